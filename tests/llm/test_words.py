import re

import pyarrow as pa

from tributary.llm.words import WordReader


def test_words_hashes_and_bounds_for_any_chunk_size():
    texts = ["The the\tTHE", None, "", "x", "ends here", "here ends", "a" * 5000, "\n\n", "é É e"]
    seen = {}
    for chunk in (1, 7, 900, 1 << 21):
        reader, found = WordReader(chunk=chunk), []
        for start, stop, words in reader.read(pa.array(["skipped", *texts]).slice(1)):
            assert len(words.bounds) == stop - start + 1
            for row in range(stop - start):
                own = range(words.bounds[row], words.bounds[row + 1])
                found.append([bytes(words.data[words.starts[i]:words.ends[i]]).decode() for i in own])
                for i, word in zip(own, found[-1]):
                    folded = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                    assert seen.setdefault(folded, words.hashes[i]) == words.hashes[i]
        assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert len(set(seen.values())) == len(seen)
