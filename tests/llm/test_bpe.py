"""Encoding and decoding against the tokenizers library itself."""

import hashlib
import os
import struct

import pytest
from tokenizers import Tokenizer

from tributary.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test, odd rows included.
TEXTS = ["Hello, World! it's 2024", None, "", "  \t\n", "Ünïcode é ́x ΣΑΣ İstanbul", "<|endoftext|>a <|EndOfText|>b x<|startoftext|>",
         "word " * 3000, "x" * 20000, "line\x0bone\x0ctwo\x85three four", "a\x00b", "日本語 テキスト 👩‍👩‍👧", "Hello, World! it's 2024"]


def test_same_ids_and_text_as_the_library(spark):
    own = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    own.no_truncation()
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").repartition(3)
    tokenizer = bpe.WordTokenizer(os.path.join(FOLDER, "word_bpe_49k.json")).learn(docs)
    rows = (docs.select("id", tokenizer.encode("text", decoded=True).alias("e"))
            .select("id", "e.*", tokenizer.decode("e.ids").alias("decoded_later")).collect())
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = own.encode(TEXTS[row.id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, bytes(row.ids)) == (len(ids), struct.pack(f"<{len(ids)}I", *ids))
        assert row.decoded == row.decoded_later == own.decode(ids, skip_special_tokens=False)


def test_documents_keep_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    own = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    texts = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        texts.setdefault(row.doc_id, []).append(hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
    found = {}
    for row in bpe.encoded_documents(spark, folder).collect():
        found.setdefault(row.doc_id, []).append(row.ids_sha256)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in texts.items()}


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        bpe.WordTokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
