"""Licence detection by sparse TF-IDF cosine similarity to templates, falling back to the nearest ancestor licence file."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    get,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
)

from orderflow.llm.frames import (
    collection_literal,
    create_literal_table,
    n_rows,
    salted_join,
    store,
    text_or_empty,
)
from orderflow.llm.license_templates import PROPRIETARY, standard_templates
from orderflow.operators.relational import lookup_join

# Assigned to a licence file that matches no template. It is also inherited, overriding licences higher in the tree.
UNKNOWN = "unknown"

# Caps the size of the broadcast template vectors.
MAX_TEMPLATE_CHARS = 4 << 20

_COSINE_DIGITS = 6

# Version terms alone do not identify a licence; otherwise page number 3 would match GPL-3.0.
_VERSION_TERM = r"^(version$|\d)"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

# Boilerplate licence prefixes. Unless stripped, they make notices for unlisted licences resemble every template.
_LICENSE_PREFIX_PATTERN = r"spdx-license-identifier|(this \w+ is )?(licensed|released|distributed) under( the| an?\b)?"


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Detect the licence of each file, given ``doc_id``, ``repo``, ``path`` and ``text`` columns.

    Each line and paragraph, plus the full text of licence files, is compared with ``templates``
    (pairs of licence id and template text). A match must reach ``min_cosine`` and share more than
    version numbers with its template. The strongest match is used, with ties broken by licence name.
    A file with no match inherits from the nearest licence file in its own or an ancestor directory
    of its ``repo``. Returns one row per input row with ``doc_id``, ``repo``, ``path``, ``license``,
    ``origin`` (``own``, ``inherited`` or ``none``), ``cosine`` and ``license_path``, the file that
    determined the licence.

    A single-word match counts only if the word is uppercase or the passage mentions licensing: ``MIT``
    and ``released under mit`` match, but the German word ``mit`` does not.

    Null or empty text declares no licence. A null path has no directory, and all rows with a null
    ``repo`` are treated as one repository. Rows with duplicate ids or paths are each evaluated on their
    own text. Other columns are ignored, and empty input returns no rows.
    """
    vectors = _build_template_vectors(
        files.sparkSession,
        list(standard_templates() if templates is None else templates),
    )
    scanned = store(
        _with_passages(files, _within_reach(*vectors, min_cosine)), "license-passages"
    )
    matches = _match_licenses(scanned, *vectors, min_cosine)
    declared = salted_join(
        scanned.drop("passages"), matches, ["content"], ["doc_id", "path"], "left"
    ).drop("n_rows")
    unknown = struct(lit(UNKNOWN).alias("license"), lit(0.0).alias("cosine"))
    declared = declared.withColumn(
        "own", coalesce("own", when(col("is_license_file"), unknown))
    )
    declared = store(declared.drop("content"), "stated-licenses")

    resolved = salted_join(
        declared,
        _find_inherited_licenses(declared),
        ["repo", "directory"],
        ["doc_id", "path"],
        "left",
    )
    has_own_license = col("own").isNotNull()
    return resolved.select(
        "doc_id",
        "repo",
        "path",
        coalesce("own.license", "above.license").alias("license"),
        when(has_own_license, "own")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        coalesce("own.cosine", "above.cosine").alias("cosine"),
        when(has_own_license, col("path"))
        .otherwise(col("above.path"))
        .alias("license_path"),
    )


def _with_passages(
    files: DataFrame, is_candidate: Callable[[Column], Column]
) -> DataFrame:
    """Derive each file's ``directory``, its candidate licence ``passages``, and their digest ``content``."""
    segments = F.filter(
        split(col("path").cast("string"), "/"), lambda segment: ~segment.isin("", ".")
    )
    parsed = files.select(
        "doc_id",
        "repo",
        "path",
        segments.alias("segments"),
        text_or_empty().alias("text"),
    )
    file_name = try_element_at("segments", lit(-1))
    parsed = parsed.withColumn(
        "is_license_file", coalesce(file_name.rlike(_LICENSE_FILE_PATTERN), lit(False))
    )

    text = col("text")
    # A paragraph ends at a line without letters or digits, such as a bare comment marker.
    lines_and_paragraphs = array_union(
        split(text, r"\n"), split(text, r"\n[^\p{L}\p{N}\n]*\n")
    )
    passages = array_union(
        F.filter(lines_and_paragraphs, is_candidate),
        # A licence file's name implies a licensing context, so prepend a licence prefix. This adds no terms.
        when(
            col("is_license_file"), array(concat(lit("Licensed under the\n"), text))
        ).otherwise(array()),
    )
    directory = when(
        file_name.isNotNull(), F.slice("segments", 1, size("segments") - 1)
    )
    file_passages = parsed.select(
        "doc_id",
        "repo",
        "path",
        "is_license_file",
        directory.alias("directory"),
        passages.alias("passages"),
    )
    # Give files without passages distinct digests to avoid skew in the join with the licence matches.
    digest_input = when(size("passages") > 0, to_json("passages")).otherwise(
        to_json(struct("doc_id", "path"))
    )
    return file_passages.withColumn("content", unhex(md5(digest_input)))


def _within_reach(
    vectors: DataFrame, unseen_idf: float, min_cosine: float
) -> Callable[[Column], Column]:
    """Build a predicate that prunes passages before the scoring shuffles, with no false negatives.

    It computes an upper bound on cosine similarity by giving each term its maximum normalized
    weight across all templates.
    """
    max_weight = array_max(
        transform("postings", lambda posting: posting["weight"] / posting["norm"])
    )
    vocabulary = vectors.select("term", "idf", max_weight.alias("peak")).collect()
    # Map lookups in Spark are linear scans, so hash the terms into many small maps.
    buckets = [{} for _ in range(len(vocabulary) + 1)]
    for entry in vocabulary:
        buckets[zlib.crc32(entry.term.encode()) % len(buckets)][entry.term] = {
            "idf": entry.idf,
            "peak": entry.peak,
        }
    hash_table = collection_literal(
        buckets, "array<map<string, struct<idf: double, peak: double>>>"
    )

    def compute_weights(known_terms: Column) -> Column:
        def compute_term_weight(start: Column, end: Column) -> Column:
            term = known_terms[start]
            entry = hash_table[(crc32(term.cast("binary")) % len(buckets)).cast("int")][
                term
            ]
            return struct(
                ((1 + log(end - start)) * entry["idf"]).alias("weight"),
                entry["peak"].alias("peak"),
            )

        run_ends = transform(
            known_terms,
            lambda term, i: when(~term.eqNullSafe(get(known_terms, i + 1)), i + 1),
        )
        return _evaluate_once(
            array_compact(run_ends),
            lambda ends: transform(
                ends,
                lambda end, i: compute_term_weight(
                    coalesce(get(ends, i - 1), lit(0)), end
                ),
            ),
        )

    def meets_threshold(weights: Column, n_distinct: Column) -> Column:
        unseen_squared_norm = (n_distinct - size(weights)) * unseen_idf**2
        norm = sqrt(
            aggregate(
                weights,
                unseen_squared_norm,
                lambda acc, term: acc + term["weight"] * term["weight"],
            )
        )
        dot_product = aggregate(
            weights, lit(0.0), lambda acc, term: acc + term["weight"] * term["peak"]
        )
        return (size(weights) > 0) & (
            dot_product >= (min_cosine - 10**-_COSINE_DIGITS) * norm
        )

    def is_candidate(terms: Column) -> Column:
        known_terms = sort_array(
            F.filter(
                terms, lambda term: term.isin([entry.term for entry in vocabulary])
            )
        )
        return _evaluate_once(
            _evaluate_once(known_terms, compute_weights),
            lambda weights: meets_threshold(weights, size(array_distinct(terms))),
        )

    return lambda passage: _evaluate_once(_extract_terms(passage), is_candidate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark re-evaluates it on every reference."""
    return transform(array(value), func)[0]


def _extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers. ``v3``, ``3`` and ``3.0`` normalize to the same term."""
    text = replace(lower(text), lit("licenc"), lit("licens"))
    text = regexp_replace(text, rf"{_LICENSE_PREFIX_PATTERN}|v(?=\d)|(?<=\d)\.0\b", " ")
    return regexp_extract_all(text, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _compute_term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` for each ``key`` and ``term``."""
    terms = texts.select(key, explode(_extract_terms(col("text"))).alias("term"))
    return terms.groupBy(key, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: list[tuple[str, str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index (``term``, ``idf`` across licences, ``postings``) and the IDF for unseen terms."""
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [
        {
            "template": {"license": license_id, "number": i},
            "text": template_text.lower(),
        }
        for i, (license_id, template_text) in enumerate(templates)
    ]
    texts = create_literal_table(
        spark, rows, "template: struct<license: string, number: int>, text: string"
    )
    unseen_idf = 1 + math.log(1 + len({license_id for license_id, _ in templates}))
    n_licenses = size(collect_set("template.license").over(Window.partitionBy("term")))
    term_weights = (
        _compute_term_frequencies(texts, "template")
        .withColumn("idf", unseen_idf - log1p(n_licenses))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
        )
    )
    postings = collect_list(struct("template", "norm", "weight")).alias("postings")
    return (
        store(term_weights.groupBy("term", "idf").agg(postings), "license-templates"),
        unseen_idf,
    )


def _match_licenses(
    scanned: DataFrame, vectors: DataFrame, unseen_idf: float, min_cosine: float
) -> DataFrame:
    """Return the best match for each ``content`` digest as ``own``. Passages are deduplicated before scoring."""
    contents = (
        scanned.filter(size("passages") > 0).groupBy("content", "passages").count()
    )
    exploded = (
        contents.withColumn("text", explode("passages"))
        .withColumn("passage", md5("text"))
        .drop("passages")
    )
    passages = exploded.groupBy("passage", "text").agg(n_rows())
    terms = _compute_term_frequencies(
        passages.select(struct("passage", "n_rows").alias("key"), "text"), "key"
    )
    terms = terms.join(broadcast(vectors), "term", "left")
    terms = terms.withColumn("own_weight", col("tf") * coalesce("idf", lit(unseen_idf)))

    norms = terms.groupBy("key").agg(
        sqrt(F.sum(col("own_weight") ** 2)).alias("own_norm")
    )
    dot_products = terms.select(
        "key", "term", "own_weight", inline("postings")
    ).groupBy("key", "template", "norm")
    dot_products = dot_products.agg(
        F.round(F.sum(col("own_weight") * col("weight")), 9).alias("product"),
        bool_or(~col("term").rlike(_VERSION_TERM)).alias("shares_word"),
        when(count("*") == 1, F.min("term")).alias("lone_word"),
    ).filter("shares_word")
    cosine = F.round(col("product") / (col("norm") * col("own_norm")), _COSINE_DIGITS)
    matches = (
        dot_products.join(norms, "key")
        .withColumn("cosine", cosine)
        .filter(col("cosine") >= min_cosine)
    )
    matches = matches.select(
        "key.*", "template.license", "product", "cosine", "lone_word"
    )
    is_license_name = col("text").contains(upper("lone_word")) | lower("text").rlike(
        f"licen[cs]|{_LICENSE_PREFIX_PATTERN}"
    )
    matches = matches.join(passages.drop("n_rows"), "passage").filter(
        col("lone_word").isNull() | is_license_name
    )
    closest_match = F.min(struct(-col("cosine"), "license", "cosine", "product")).alias(
        "match"
    )
    passage_matches = matches.groupBy("passage", "n_rows").agg(closest_match)

    # Rank passages by unnormalized dot product so that a full grant outweighs a mention of another licence.
    content_matches = salted_join(
        exploded.drop("text"), passage_matches, ["passage"], ["content"]
    ).select("content", "count", "match.*")
    own_license = struct("license", "cosine").alias("own")
    best_match = F.min(
        struct(col("license") == PROPRIETARY, -col("product"), own_license)
    )["own"]
    return content_matches.groupBy("content", col("count").alias("n_rows")).agg(
        best_match.alias("own")
    )


def _find_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Return the nearest licence file as ``above`` for each directory that contains or inherits one."""
    license_info = struct("own.license", "own.cosine", "path").alias("above")
    license_files = declared.filter("is_license_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    directory_licenses = license_files.agg(
        F.min(struct(-col("own.cosine"), license_info))["above"].alias("above")
    )

    directories = (
        declared.filter(col("directory").isNotNull())
        .groupBy("repo", "directory")
        .agg(n_rows())
    )
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestor_licenses = lookup_join(
        ancestors, directory_licenses, ["repo", "ancestor"], nulls_match=True
    )
    return ancestor_licenses.groupBy("repo", "directory", "n_rows").agg(
        max_by("above", "depth").alias("above")
    )
