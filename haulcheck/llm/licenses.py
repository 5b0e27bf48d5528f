"""Find licence notices by diagonal voting over word k-grams.

Every run of a few words votes for the template positions with the same words. In a copied
notice, document position minus template position stays the same, so votes gather on one
diagonal; an added or missing word moves the rest to a neighbouring one. Diagonals with
votes are merged with their neighbours, and the merged span must cover enough of the
template's words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import words as W
from haulcheck.session import read_table

GRAM_WORDS = 3
# Words that may be added or missing in all before a diagonal no longer counts as near.
NEAR = 5
# Share of a template's words that a span must cover.
COVERAGE = 0.7
# Up to this many k-grams of templates are broadcast; with more, Spark joins by a shuffle.
BROADCAST_GRAMS = 1_000_000

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label and text of common notices; several texts may share a label.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License. "
               "You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
]

NOTICE = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("phrases", T.ArrayType(T.StringType(), False), False),
    T.StructField("places", T.ArrayType(T.LongType(), False), False),
])


def _hashes(text: str) -> np.ndarray:
    return W.split_words(pa.array([text]), W.ALNUM_LOWER).hashes


def template_grams(spark: SparkSession, templates: list[tuple[str, str]], k: int) -> DataFrame:
    """Hash, template number, position, number of words and label of all template k-grams."""
    rows = []
    for i, (label, text) in enumerate(templates):
        words = _hashes(text)
        for at, h in enumerate(W.rolling(words, k).view(np.int64).tolist()):
            rows.append((h, i, at, len(words), label))
    return spark.createDataFrame(rows, "gram long, template int, at int, size int, label string")


def _grams(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        words = W.split_words(batch.column("text"), W.ALNUM_LOWER)
        counts = np.maximum(words.counts() - k + 1, 0)
        grams = W.rolling(words.hashes, k)[words.starts_of(k)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), W.lists(grams.view(np.int64), counts, pa.int64())], ["key", "grams"])


def _phrases(batches: Iterator[pa.RecordBatch], text: str, out: str,
             phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    wanted = [(label, len(h), W.rolling(h, len(h))[0])
              for label, h in ((label, _hashes(phrase)) for phrase, label in phrases.items())]
    for batch in W.slices(batches, text):
        words = W.split_words(batch.column(text), W.ALNUM_LOWER)
        labels: list[list[str]] = [[] for _ in range(batch.num_rows)]
        places: list[list[int]] = [[] for _ in range(batch.num_rows)]
        for length in {n for _, n, _ in wanted}:
            starts = words.starts_of(length)
            grams = W.rolling(words.hashes, length)[starts]
            for label, n, h in wanted:
                for at in starts[grams == h].tolist() if n == length else ():
                    row = int(np.searchsorted(words.first, at, side="right")) - 1
                    labels[row].append(label)
                    places[row].append(at - int(words.first[row]))
        yield W.with_struct(batch, out, {
            "n_words": pa.array(words.counts(), pa.int64()),
            "phrases": pa.array([sorted(set(x)) for x in labels], pa.list_(pa.string())),
            "places": pa.array([sorted(x) for x in places], pa.list_(pa.int64()))})


def _key(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def notices(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] | None = None,
            k: int = GRAM_WORDS) -> DataFrame:
    """Template copies in distinct texts: ``key`` (the text's MD5), ``label``, ``start`` and
    ``end`` (words, from 0) and ``coverage``, the share of the template's words found there.
    """
    grams = docs.select(_key(text).alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda b: _grams(b, k), "key binary, grams array<long>").select("key", F.posexplode("grams"))
    known = template_grams(docs.sparkSession, templates or TEMPLATES, k)
    if known.count() <= BROADCAST_GRAMS:
        known = F.broadcast(known)
    diagonals = grams.join(known, F.col("col") == F.col("gram")).groupBy(
        "key", "template", "size", "label", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.array_sort(F.collect_set("at")).alias("at"))
    # Each diagonal stands for itself, and once more with those up to NEAR words to either side.
    near = Window.partitionBy("key", "template").orderBy("diagonal").rangeBetween(-NEAR, NEAR)
    merged = diagonals.withColumn("near", F.collect_list(F.struct("diagonal", "at")).over(near)).withColumn(
        "near", F.explode(F.array("near", F.array(F.struct("diagonal", "at")))))
    words = F.array_distinct(F.flatten(F.transform(F.flatten("near.at"), lambda a: F.sequence(a, a + k - 1))))
    starts = F.transform("near", lambda x: x["diagonal"] + F.array_min(x["at"]))
    ends = F.transform("near", lambda x: x["diagonal"] + F.array_max(x["at"]) + k)
    spans = merged.select("key", "label", F.array_min(starts).alias("start"), F.array_max(ends).alias("end"),
                          (F.size(words) / F.col("size")).alias("coverage"), "size").where(
        (F.col("coverage") >= COVERAGE) & (F.col("end") - F.col("start") <= F.col("size") + NEAR)).distinct()
    # Licences that differ by a word match each other's notices: the one covered best is meant,
    # then the longest, then the tightest span.
    longest = max(len(_hashes(text)) for _, text in templates or TEMPLATES) + NEAR
    beside = Window.partitionBy("key").orderBy("start").rangeBetween(-longest, longest)
    better = F.exists("rivals", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")) & (
        F.struct(x["coverage"], x["size"], x["start"] - x["end"]) > F.struct(
            "coverage", "size", F.col("start") - F.col("end"))))
    return spans.withColumn("rivals", F.collect_set(F.struct("start", "end", "coverage", "size")).over(beside)).where(
        ~better).drop("size", "rivals").distinct()


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None, out: str = "license") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_words``; ``phrases`` and ``places``, labels of the phrases that stand in the
    text and the words at which they start; ``notices``, the labels of copied templates; and
    ``score``, the largest share of a template found, 0 where none is. Texts that are null
    or empty have no words and no labels. Texts of any length are read whole. Where notices
    of several templates overlap, the one covered best counts.
    """
    phrases = PHRASES if phrases is None else phrases
    docs = docs.drop(out)
    key, own, labels, score = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "own", "labels", "score"))
    found = notices(docs, text, templates).groupBy(F.col("key").alias(key)).agg(
        F.array_sort(F.collect_set("label")).alias(labels), F.max("coverage").alias(score))
    based = docs.mapInArrow(lambda b: _phrases(b, text, out, phrases),
                            T.StructType([*docs.schema.fields, T.StructField(out, NOTICE)]))
    return based.withColumn(own, _key(text)).join(found, F.col(own) == F.col(key), "left").withColumn(out, F.struct(
        f"{out}.*", F.coalesce(labels, F.array().cast("array<string>")).alias("notices"),
        F.coalesce(score, F.lit(0.0)).alias("score"))).drop(
        key, own, labels, score)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs).drop("text")
    both = F.array_sort(F.array_distinct(F.concat("license.phrases", "license.notices")))
    return found.select(
        "doc_id", "license.n_words", F.size("license.places").cast("long").alias("n_base"),
        F.array_min("license.places").alias("first_word"), F.array_max("license.places").alias("last_word"),
        F.array_join("license.phrases", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        "license.score")
