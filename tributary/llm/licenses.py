"""License notices anywhere in documents, matched against templates.

The search is that of ``containment``: MinHash bands over overlapping text
windows retrieve templates with a collision probability of at least 0.999, and
exact shingle containment verifies them.  Where several fit one passage, the
one that it holds most of counts, and of equal ones the longest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import table_path
from .containment import find_passages

#: License identifiers and the notices by which texts name them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
]
for _name, _words in (("GPL", "General"), ("AGPL", "Affero General"), ("LGPL", "Lesser General")):
    NOTICES += [(_name, f"This work is licensed under the GNU {_words} Public License")]
    if _name != "GPL":
        NOTICES += [(_name, f"This {_what} is free software: you can redistribute it and/or modify it under the terms of the GNU {_words} Public License")
                    for _what in ("program", "library")]
#: Five words in a row that tell a notice from those of other licenses or versions.
TELLING = ["General Public License, version 2", "General Public License, version 3", "the GNU Affero General Public",
           "the GNU Lesser General Public", "the GNU General Public License", "Public License, v. 2.0"]


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id``, ``text_hash``, ``license`` and ``containment`` of each
    license that a document names; odd rows are treated as in ``containment.find_contained``."""
    spark = documents.sparkSession
    rows = [(n, name, text, next((t for t in TELLING if t in text), None)) for n, (name, text) in enumerate(notices)]
    templates = spark.createDataFrame(rows, "item_id int, license string, text string, telling string")
    passage = Window.partitionBy("doc_id", "text_hash", "start").orderBy(F.desc("share"), F.desc("size"))
    return (find_passages(documents, templates, least_words=1)
            .withColumn("rank", F.rank().over(passage)).filter("rank = 1")
            .join(templates.select("item_id", "license"), "item_id")
            .groupBy("doc_id", "text_hash", "license").agg(F.max("share").alias("containment")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents name, to keep only texts that may be used."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return find_notices(documents).select("doc_id", "license", "containment")
