"""Detect the licence of every file in a directory tree, using only built-in DataFrame functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams, computed as a join on the term. A file without its own licence inherits
from the nearest ancestor directory that has a licence file. Only the extracted notices are
shuffled, and they are deduplicated before matching.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from holdfast.llm.frames import document_key, look_up
from holdfast.llm.license_templates import (
    FALLBACK_LICENSE,
    LICENSE_NAME_WORDS,
    TEMPLATES,
    UNKNOWN_LICENSE,
    VERSION_PATTERN,
    FullText,
)
from holdfast.runtime import checkpoint, create_small_df

# A line, paragraph or line span is a candidate header if it has one of these (case-insensitive).
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "permission",
    "public domain",
    "redistribut",
    "proprietary",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_COMMENT_PATTERN = r"[ \t]*+[#/*;%-]++[ \t]*+\S"
_KEYWORD_PATTERN = "|".join(LICENSE_KEYWORDS).replace(" ", r"\W++")
_WORD_PATTERN = r"[\p{L}\p{N}]++"
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\w\n]*+(copyright\b.*(\d{4}|\(c\)|©).*|all rights reserved\W*?)$"
)
_MATCH_SCHEMA = "struct<rank int, distance double, license string, cosine double>"
_MAX_TEMPLATE_CHARACTERS = 16 << 20


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
    same_text_cosine: float = 0.95,
    similar_text_cosine: float = 0.3,
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``evidence`` (header, license_file or
    inherited) and ``evidence_path``; the last four are null if no licence is found.

    A licence file is first compared as a whole, excluding copyright lines. It gets a template's
    licence if the similarity is at least ``same_text_cosine``. If it only reaches
    ``similar_text_cosine`` against a full licence text, it is ``UNKNOWN_LICENSE``, regardless of
    the licences it quotes. Otherwise it is searched for headers like any other file, and nothing is
    inherited from it if none is found. A header may appear anywhere and be wrapped at any width. It
    must reach ``min_cosine``, and is ``UNKNOWN_LICENSE`` unless it names the same licence and
    version as its template. The match with the highest cosine wins, with ties broken by name.

    A file with null or empty text can only inherit a licence, and one with a null path is excluded
    from inheritance. Duplicate rows get the same result, ids may be null, and empty input produces
    empty output.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    files_df = checkpoint(
        files.select(
            document_key("path", "text").alias("key"),
            "path",
            regexp_extract("path", "(?s)^.*/", 0).alias("directory"),
            is_license_file.alias("is_license_file"),
            _notices(col("text"), is_license_file, templates).alias("notices"),
        )
    )
    notices = files_df.select("key", inline("notices"))
    notice_hash = unhex(md5(concat(col("is_whole").cast("string"), "notice")))
    notices = notices.withColumn("notice_id", notice_hash)
    thresholds = _MatchThresholds(min_cosine, same_text_cosine, similar_text_cosine)
    matches = _match_templates(
        notices.dropDuplicates(["notice_id"]), templates, thresholds
    )
    file_matches = look_up(
        notices.select("key", "notice_id"), matches, ["notice_id"], "key", "inner"
    )
    best_matches = file_matches.groupBy("key").agg(F.min("match").alias("own"))
    files_df = checkpoint(files_df.drop("notices").join(best_matches, "key", "left"))

    resolved_df = look_up(
        files_df, _resolve_inherited_licenses(files_df), ["directory"], spread_by="key"
    )
    has_own_license = col("own").isNotNull()
    match = coalesce("own", "grant.own")
    evidence = when(
        has_own_license,
        when(col("is_license_file"), "license_file").otherwise("header"),
    )
    return resolved_df.select(
        "key.doc_id",
        "path",
        match["license"].alias("license"),
        match["cosine"].alias("cosine"),
        evidence.when(match.isNotNull(), "inherited").alias("evidence"),
        when(has_own_license, col("path"))
        .otherwise(col("grant.path"))
        .alias("evidence_path"),
    )


class _MatchThresholds(NamedTuple):
    header: float
    same_text: float
    similar_text: float


def _has_license_keyword(text: Column) -> Column:
    """Check whether ``text`` contains a licence keyword, which may span a line break.

    A cheap substring check runs first so that most texts skip the regex.
    """
    return reduce(
        or_, (text.contains(keyword.split()[-1]) for keyword in LICENSE_KEYWORDS)
    ) & text.rlike(_KEYWORD_PATTERN)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda argument so it is evaluated once, not at each use in ``body``."""
    return transform(array(value), body)[0]


def _notices(
    text: Column, is_license_file: Column, templates: Mapping[str, Sequence[str]]
) -> Column:
    """Extract the lowercased candidate notices to match against the templates.

    Candidates are the lines, comment blocks, paragraphs and line spans that contain a licence
    keyword. For a licence file, the whole text is also a candidate.
    """

    def to_notice_struct(notice: Column, is_whole: bool) -> Column:
        return struct(notice.alias("notice"), lit(is_whole).alias("is_whole"))

    def extract_candidates(lower_text: Column) -> Column:
        continuation_pattern = (
            rf"(?m)^({_COMMENT_PATTERN}.*)\r?\n(?={_COMMENT_PATTERN})"
        )
        blocks = split(regexp_replace(lower_text, continuation_pattern, "$1 "), "\n")
        lines = split(lower_text, "\n")
        paragraphs = split(lower_text, r"\n[ \t\r]*\n")
        segments = concat(lines, blocks, paragraphs, _runs(lower_text, templates))
        keyword_segments = array_distinct(F.filter(segments, _has_license_keyword))
        headers = transform(
            keyword_segments, lambda notice: to_notice_struct(notice, False)
        )
        full_text = to_notice_struct(
            regexp_replace(lower_text, _COPYRIGHT_LINE_PATTERN, ""), True
        )
        candidates = concat(
            headers, when(is_license_file, array(full_text)).otherwise(array())
        )
        return when(_has_license_keyword(lower_text), candidates)

    return _let(lower(text), extract_candidates)


def _runs(lower_text: Column, templates: Mapping[str, Sequence[str]]) -> Column:
    """Extract the line spans around each keyword, sized to fit each template with that keyword.

    This isolates a wrapped notice from any code or prose in the same paragraph.
    """
    context_sizes = from_json(
        lit(json.dumps(_keyword_context_sizes(templates))),
        "map<string, array<array<int>>>",
    )

    def word_line_numbers(line: Column, line_idx: Column) -> Column:
        return array_repeat(
            line_idx.cast("long"), regexp_count(line, lit(_WORD_PATTERN))
        )

    def extract_spans(text: Column) -> Column:
        lines = text["lines"]
        words = text["words"]
        n_lines = size(text["lines"])

        def line_of(word_idx: Column) -> Column:
            return text["line_of"][greatest(least(word_idx, size(words) - 1), lit(0))]

        def spans_at(word: Column, word_idx: Column) -> Column:
            # Encode the first and last line as one number so spans deduplicate in linear time.
            return transform(
                try_element_at(context_sizes, word),
                lambda context: line_of(word_idx - context[0]) * n_lines
                + line_of(word_idx + context[1]),
            )

        def span_to_text(span: Column) -> Column:
            first = call_function("div", span, n_lines)
            last = span % n_lines
            return array_join(F.slice(lines, first + 1, last - first + 1), "\n")

        spans = flatten(array_compact(transform(words, spans_at)))
        return transform(array_distinct(spans), span_to_text)

    tokenized = struct(
        split(lower_text, "\n").alias("lines"),
        regexp_extract_all(lower_text, lit(_WORD_PATTERN), 0).alias("words"),
        flatten(transform(split(lower_text, "\n"), word_line_numbers)).alias("line_of"),
    )
    return _let(tokenized, extract_spans)


def _keyword_context_sizes(
    templates: Mapping[str, Sequence[str]],
) -> dict[str, list[tuple[int, int]]]:
    """Map the word that starts a template's first keyword to the word counts before and after it."""
    context_sizes = {}
    for text in (text for notices in templates.values() for text in notices):
        words = re.findall(r"[^\W_]+", text.lower())
        if not isinstance(text, FullText) and (
            match := re.search(_KEYWORD_PATTERN, " ".join(words))
        ):
            word_idx = match.string.count(" ", 0, match.start())
            context_sizes.setdefault(words[word_idx], set()).add(
                (word_idx, len(words) - 1 - word_idx)
            )
    return {word: sorted(sizes) for word, sizes in context_sizes.items()}


def _term_frequencies(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term``."""
    words = regexp_extract_all(lower(column), lit(r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    terms = explode(concat("words", array_compact(bigrams))).alias("term")
    exploded = df.select(*keys, words.alias("words")).select(*keys, terms)
    return exploded.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _extract_license_identifiers(column: str) -> Column:
    """Extract the ``words`` and ``versions`` that identify licences in a text.

    ``title`` holds the first such word and the first number that follows the word "version".
    """
    words, versions = (
        array_distinct(regexp_extract_all(lower(column), lit(pattern), 1))
        for pattern in (rf"\b({'|'.join(LICENSE_NAME_WORDS)})\b", VERSION_PATTERN)
    )
    first_version = get(
        regexp_extract_all(lower(column), lit(rf"version\s++{VERSION_PATTERN}"), 1), 0
    )
    title = array_compact(array(get(words, 0), first_version))
    fields = {"words": array_sort(words), "versions": versions, "title": title}
    return struct(*[field.alias(name) for name, field in fields.items()])


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the template metadata, an inverted index and the IDF for unseen terms.

    The index holds the ``idf`` and ``postings`` of each ``term``.
    """
    texts = [
        (name, text, isinstance(text, FullText))
        for name, notices in templates.items()
        for text in (*notices, f"SPDX-License-Identifier: {name}")
    ]
    rows = [(template_id, *text) for template_id, text in enumerate(texts)]
    templates_df = create_small_df(
        spark, rows, "template int, license string, text string, is_full boolean"
    )

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + len(texts)) / (1 + doc_freq))

    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    index_df = (
        _term_frequencies(templates_df.coalesce(1), "text", ["template"])
        .withColumn("idf", idf(count("*").over(Window.partitionBy("term"))))
        .withColumn("unit", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "unit")).alias("postings"))
    )
    metadata_df = templates_df.withColumn(
        "expected", _extract_license_identifiers("text")
    ).drop("text")
    if sum(len(text) for _, text, _ in texts) <= _MAX_TEMPLATE_CHARACTERS:
        metadata_df = broadcast(metadata_df)
        index_df = broadcast(index_df)
    return metadata_df, index_df, idf(lit(0))


def _match_templates(
    notices: DataFrame,
    templates: Mapping[str, Sequence[str]],
    thresholds: _MatchThresholds,
) -> DataFrame:
    """Return the best ``match`` per ``notice_id``, as a struct that sorts better matches first."""
    metadata_df, index_df, unseen_idf = _build_template_index(
        notices.sparkSession, templates
    )
    weight = col("tf") * coalesce("idf", unseen_idf)
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("notice_id")))
    cosine = col("cosine")
    is_full = col("is_full")
    candidates = (
        _term_frequencies(notices, "notice", ["notice_id"])
        .join(index_df, "term", "left")
        .select("notice_id", "postings", (weight / norm).alias("share"))
        .select("notice_id", "share", inline("postings"))
        .groupBy("notice_id", "template")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(F.round(F.sum(col("share") * col("unit")), 9).alias("cosine"))
        .filter(cosine >= min(thresholds))
        .join(
            notices.withColumn("named", _extract_license_identifiers("notice")).drop(
                "notice"
            ),
            "notice_id",
        )
        .join(metadata_df, "template")
    )

    def has_expected(field: str) -> Column:
        return size(array_except(f"expected.{field}", f"named.{field}")) == 0

    identifiers_match = has_expected("versions") & (
        col("expected.words") == col("named.words")
    )
    # A full text may mention related licences, but its own name always comes first.
    has_title = when(is_full, has_expected("title")).otherwise(identifiers_match)
    is_header = ~is_full & (cosine >= thresholds.header)
    name = col("license")
    # (condition, licence) rules in order of precedence.
    rules = [
        (col("is_whole") & (cosine >= thresholds.same_text) & has_title, name),
        (
            col("is_whole") & (cosine >= thresholds.similar_text) & is_full,
            lit(UNKNOWN_LICENSE),
        ),
        (is_header & (name != FALLBACK_LICENSE) & identifiers_match, name),
        (is_header & (name != FALLBACK_LICENSE), lit(UNKNOWN_LICENSE)),
        (is_header, name),
    ]
    matches = [
        when(
            condition,
            struct(lit(rank), 1 - cosine, license, cosine).cast(_MATCH_SCHEMA),
        )
        for rank, (condition, license) in enumerate(rules)
    ]
    best_matches = candidates.groupBy("notice_id").agg(
        F.min(coalesce(*matches)).alias("match")
    )
    return best_matches.filter(isnotnull("match"))


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """For each ``directory``, return the nearest licence file in or above it as ``grant``."""
    directory_licenses = (
        files_df.filter(col("is_license_file") & col("own").isNotNull())
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct("own", "path")).alias("grant"))
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    prefix = expr(
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"
    )
    directories = checkpoint(files_df.select("directory").distinct())
    ancestors = directories.withColumn("depth", explode(depths)).withColumn(
        "ancestor", prefix
    )
    candidates = look_up(
        ancestors, directory_licenses, ["ancestor"], spread_by="directory", how="inner"
    )
    return candidates.groupBy("directory").agg(max_by("grant", "depth").alias("grant"))
