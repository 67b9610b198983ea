"""License detection using an exact set-similarity join between text blocks and templates, in Spark SQL."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    when,
)

from orbitscreen.functions.evaluation import evaluate_once
from orbitscreen.llm.corpus import select_texts

# Words are delimited by ASCII punctuation, whitespace and control characters. The delimiters are listed individually
# because Java's regex engine uses a lookup table for single characters but checks ranges sequentially.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
CONTAINMENT = 0.8
BLOCK_STRIDE = 96
# Maximum total word count across all templates. Bounds the size of the broadcast index.
MAX_TEMPLATE_WORDS = 20_000

# The Kelvin sign is the only non-ASCII character that lowercases to plain ASCII, so it is replaced before lowercasing.
_KELVIN = "\N{KELVIN SIGN}", "\N{GREEK CAPITAL LETTER KAPPA}"


@dataclass(frozen=True)
class Template:
    """A license notice (may match partially and in any word order) or a phrase (must match word for word)."""

    label: str
    text: str
    is_phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.replace(*_KELVIN).lower())


# The names of the four most common licenses.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", is_phrase=True),
    Template("apache", "Apache License", is_phrase=True),
    Template("cc-by", "CC BY", is_phrase=True),
    Template("mit", "MIT License", is_phrase=True),
)
# Adds more license names and the opening text of standard license notices.
TEMPLATES = (
    *BASE_PHRASES,
    Template("lgpl", "GNU Lesser General Public License", is_phrase=True),
    Template("agpl", "GNU Affero General Public License", is_phrase=True),
    Template("mpl", "Mozilla Public License", is_phrase=True),
    Template("cc-by-nc", "CC BY-NC", is_phrase=True),
    Template("cc-by-sa", "CC BY-SA", is_phrase=True),
    Template("all-rights-reserved", "All rights reserved", is_phrase=True),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = CONTAINMENT,
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Return the text blocks that contain at least ``threshold`` of a notice's distinct words, or an exact phrase.

    Each row has ``doc_id``, ``block_start`` (the block's word offset), ``template`` (its index in ``templates``),
    ``label``, ``containment`` and, for phrases, ``places`` (the start offsets of the matches). Word offsets are
    zero-based. Blocks start every ``stride`` words and overlap enough that any template fits within a single block.

    Uses prefix filtering: words are sorted by ascending block frequency across the corpus. A matching block must
    contain a word from the template's prefix, so only prefixes are indexed. A candidate is verified only if the block
    has enough vocabulary words in total (length filter) and from the shared word onward (positional filter).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    lengths = [len(template.words) for template in templates]
    if min(lengths, default=0) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each template needs a word, and together they may have {MAX_TEMPLATE_WORDS} words"
        )
    blocks = _split_into_blocks(select_texts(docs), stride, stride + max(lengths) - 1)
    sorted_vocab = _sort_by_block_frequency(
        blocks, sorted({word for template in templates for word in template.words})
    )

    # array_intersect preserves the order of its first argument.
    token_sets = blocks.withColumn(
        "tokens",
        evaluate_once(array_intersect(_word_array_literal(sorted_vocab), "words")),
    )
    probes = token_sets.select("*", posexplode("tokens").alias("position", "token"))
    candidates = probes.join(
        broadcast(
            _build_prefix_index(docs.sparkSession, templates, sorted_vocab, threshold)
        ),
        "token",
    )
    candidates = candidates.filter(
        "size(tokens) >= needed AND size(tokens) - position >= needed"
    )
    verified = candidates.withColumn(
        "shared", evaluate_once(array_intersect("tokens", "template_words"))
    )
    # Keep each (block, template) pair only at its rarest shared word to deduplicate without a shuffle.
    verified = verified.filter("size(shared) >= needed AND shared[0] = token")

    phrase_offsets_sql = f"""filter(
        sequence(block_start, block_start + {stride - 1}),
        place -> is_phrase AND slice(words, place - block_start + 1, size(template_words)) = template_words)"""
    matches = verified.withColumn(
        "places", evaluate_once(expr(phrase_offsets_sql).cast("array<bigint>"))
    )
    return matches.filter("NOT is_phrase OR size(places) > 0").selectExpr(
        "doc_id",
        "block_start",
        "template",
        "label",
        "size(shared) / distinct_words AS containment",
        "places",
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base_templates: Sequence[Template] = BASE_PHRASES,
    threshold: float = CONTAINMENT,
) -> DataFrame:
    """Return each row's ``n_words``, sorted matching ``labels`` and maximum containment as ``score``.

    Templates that are also in ``base_templates`` are reported separately: ``n_base`` (occurrence count),
    ``first_word`` and ``last_word`` (minimum and maximum start offset), and ``base_labels``.

    Unmatched texts, including nulls, get empty labels, null offsets and a score of 0. Rows that share an id,
    including a null id, each report the distinct matches across all of those rows.
    """
    is_base = col("template").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )
    base_offsets = when(is_base, col("places"))

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    matches = find_matching_blocks(docs, templates, threshold).distinct()
    match_summary = matches.groupBy(col("doc_id").alias("found_in")).agg(
        F.sum(array_size(base_offsets)).alias("n_base"),
        F.min(array_min(base_offsets)).alias("first_word"),
        F.max(array_max(base_offsets)).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    word_counts = select_texts(docs).select(
        "doc_id", regexp_count("text", lit(WORD)).cast("long").alias("n_words")
    )
    joined = word_counts.join(
        match_summary, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).drop("found_in")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _split_into_blocks(texts: DataFrame, stride: int, block_size: int) -> DataFrame:
    lowercased = lower(replace("text", *map(lit, _KELVIN)))
    tokenized = texts.select(
        "doc_id",
        evaluate_once(regexp_extract_all(lowercased, lit(WORD), 0)).alias("words"),
    )
    blocks = tokenized.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - 1, 0), {stride})) AS block_start",
    )
    return blocks.withColumn(
        "words", F.slice("words", col("block_start") + 1, block_size)
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by ascending block frequency. Other words cannot contribute to an overlap."""
    block_tokens = blocks.select(
        explode(array_intersect(_word_array_literal(vocabulary), "words")).alias(
            "token"
        )
    )
    frequency = dict(block_tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per template and prefix word. A prefix holds the rarest words; a match needs at least one."""
    rank = {word: position for position, word in enumerate(sorted_vocab)}
    entries = []
    for template_id, template in enumerate(templates):
        tokens = sorted(set(template.words), key=rank.get)
        min_overlap = (
            len(tokens)
            if template.is_phrase
            else math.ceil(Fraction(str(threshold)) * len(tokens))
        )
        entries.append(
            {
                "template": template_id,
                "label": template.label,
                "is_phrase": template.is_phrase,
                "template_words": template.words,
                "distinct_words": len(tokens),
                "needed": min_overlap,
                "prefix": tokens[: len(tokens) - min_overlap + 1],
            }
        )
    schema = """ARRAY<STRUCT<template: INT, label: STRING, is_phrase: BOOLEAN, template_words: ARRAY<STRING>,
        distinct_words: INT, needed: INT, prefix: ARRAY<STRING>>>"""
    index = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(entries)), schema))
    )
    return index.withColumn("token", explode("prefix")).drop("prefix")


def _word_array_literal(words: list[str]) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per word."""
    return split(lit(" ".join(words)), " ")
