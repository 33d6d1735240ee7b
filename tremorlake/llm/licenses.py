"""License detection for files, based on their own notices or the nearest ancestor license file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.binding import let
from tremorlake.functions.names import column, unique_temp_names
from tremorlake.llm.license_templates import PROPRIETARY
from tremorlake.operators.skew import get_max_row_per_key, salted_join
from tremorlake.storage.scratch import Scratch, materialize

MIN_SIMILARITY = 0.5
# Reported for a license file that matches no template.
UNRECOGNISED = "NOASSERTION"
# Maximum number of (term, template) weights to broadcast, at 24 bytes each.
_MAX_BROADCAST_WEIGHTS = 1_000_000

# Matches LICENSE, COPYING.LESSER, LICENSE-MIT, MIT-LICENSE.txt and similar, but not license.py.
_LICENSE_FILE_PATTERN = r"(?i)(^|/)(\w+-)?((un)?licen[cs]e|copying|copyright)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?\z"
# Lowercase keywords that identify candidate license notices.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "permit",
    "redistribut",
    "software",
    "warrant",
    "disclaimer",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "gpl",
)
_WORD_PATTERN = r"\d+(?:\.\d+)?|\p{L}[\p{L}\d]*"
# Lines that are blank or contain only punctuation and symbols.
_PARAGRAPH_END_PATTERN = r"\n(?:[^\p{L}\d\n]*+\n)++"
# Sentence-ending punctuation, excluding mid-sentence abbreviations such as "v. 2.0" or "Inc. nor".
_SENTENCE_END_PATTERN = r"""(?<=[.!?])(?!(?<=\b(?i:\p{L}|inc|ltd|co|corp)\.)\W++[a-z\d])["'”’)\]]*+[\s\h]++|[。！？]"""
# A block comment, or consecutive line comments.
_COMMENT_PATTERN = r"(?m)^\h*+(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))|(?:^\h*+(?:[#*;%!]|//|--).*+\R?)++"
_MATCH_COLUMNS = ["license", "similarity"]


def scan_licenses(
    files: DataFrame,
    templates: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    repo: str = "repo",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add `license`, `similarity`, `license_origin` and `license_path` to each row, and drop `text`.

    Candidate notices are the comments, paragraphs, lines and sentences that contain a license
    keyword, extracted in full from anywhere in the file, plus consecutive runs of such paragraphs,
    lines or sentences. The full text of a license file is also a candidate. The notice with the
    highest TF-IDF cosine similarity to any of the `templates` (`license`, `text`) determines the
    license, provided it reaches `min_similarity`. Ties go to the license name that sorts last, and
    "all rights reserved" is only a fallback. If a file matches templates of two licenses and one
    contains the other, as with 3-clause and 2-clause BSD, only the longer one is considered,
    because some fragment of its text always scores higher against the shorter one.

    `license_origin` is `notice` or `license_file` if the file declares its own license. Otherwise
    it is `inherited`, and `license_path` points to the best-matching license file in the nearest
    enclosing directory of the same `repo`. A license file that is empty or matches no template
    yields NOASSERTION and shadows those in higher directories. If no license applies, all four
    columns are null.

    Uses only built-in functions. Each text is read once, in full, and only notices are shuffled.
    Notices are deduplicated before scoring, and ancestors are looked up once per directory.

    A null text has no notices, a null path belongs to the root directory, and a null repo is
    treated as its own repo. Duplicate rows are preserved. Without templates, no license is
    recognized. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    temp_cols = unique_temp_names(
        files.columns, "repo", "folder", "is_license", "notices", "evidence"
    )
    repo_key, folder, is_license, notices, notices_hash = temp_cols
    file_path = F.coalesce(column(path), F.lit(""))
    parsed_df = (
        files.withColumns({repo_key: column(repo), folder: _folder(file_path)})
        .withColumn(is_license, file_path.rlike(_LICENSE_FILE_PATTERN))
        .withColumn(
            notices,
            F.explode(F.array(_extract_notices(column(text), F.col(is_license)))),
        )
        .withColumn(
            notices_hash,
            F.when(F.size(notices) > 0, F.unhex(F.sha2(F.to_json(notices), 256))),
        )
    )
    parsed_df = materialize(parsed_df.drop(text))
    normalized_df = parsed_df.select(*temp_cols, column(path)).toDF(
        "repo", "folder", "is_license", "notices", "evidence", "path"
    )

    declared_df = _detect_declared_licenses(normalized_df, templates, min_similarity)
    inherited_df = _find_nearest_license_files(normalized_df, declared_df)
    declared, inherited = unique_temp_names(parsed_df.columns, "here", "above")
    joined_df = salted_join(
        parsed_df,
        declared_df.select("evidence", F.struct(*_MATCH_COLUMNS)).toDF(
            notices_hash, declared
        ),
        [notices_hash],
        "left",
    )
    joined_df = salted_join(
        joined_df,
        inherited_df.toDF(repo_key, folder, inherited),
        [repo_key, folder],
        "left",
    )

    declared = F.col(declared)
    inherited = F.col(inherited)
    is_license = F.col(is_license)
    declares_license = is_license | declared.isNotNull()
    origin = (
        F.when(is_license, "license_file")
        .when(declares_license, "notice")
        .when(inherited.isNotNull(), "inherited")
    )
    output_cols = {
        "license": F.when(
            declares_license, F.coalesce(declared.license, F.lit(UNRECOGNISED))
        ).otherwise(inherited.license),
        "similarity": F.when(declares_license, declared.similarity).otherwise(
            inherited.similarity
        ),
        "license_origin": origin,
        "license_path": F.when(declares_license, column(path)).otherwise(
            inherited.path
        ),
    }
    return joined_df.withColumns(output_cols).drop(*temp_cols, declared, inherited)


def compute_template_similarities(
    notices: DataFrame, templates: DataFrame
) -> DataFrame:
    """For each (`notice_id`, `notice`), return the best template `similarity` per `license` that shares a term.

    Terms are word unigrams and bigrams. The TF-IDF weight is (1 + ln count) * (1 + ln(licenses /
    licenses containing the term)), which favors terms that distinguish licenses. Out-of-vocabulary
    terms, such as a copyright holder's name, get the minimum IDF of 1. Dot products are computed by
    joining on shared terms. `template` is the hash of the best-matching template.
    """
    templates = _with_template_hash(templates)
    n_licenses = templates.select("license").distinct().count()
    idf = 1 + F.log(
        n_licenses / F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    weights = _compute_term_frequencies(
        templates, ["template", "license"], "text"
    ).withColumn("idf", idf)
    template_norm = F.sqrt(
        F.sum(F.pow(F.col("tf") * F.col("idf"), 2)).over(Window.partitionBy("template"))
    )
    weights = materialize(
        weights.withColumn("unit", F.col("tf") * F.col("idf") / template_norm)
    )
    can_broadcast = weights.count() <= _MAX_BROADCAST_WEIGHTS

    def join_on_term(terms: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return (
            terms.join(F.broadcast(lookup), "term", how)
            if can_broadcast
            else salted_join(terms, lookup, ["term"], how)
        )

    terms = join_on_term(
        _compute_term_frequencies(notices, ["notice_id"], "notice"),
        weights.select("term", "idf").distinct(),
        "left",
    )
    terms = terms.withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    notice_norm = F.sqrt(
        F.sum(F.pow("weight", 2)).over(Window.partitionBy("notice_id"))
    )
    terms = terms.select(
        "notice_id", "term", (F.col("weight") / notice_norm).alias("own_unit")
    )
    similarities = (
        join_on_term(
            terms, weights.select("term", "template", "license", "unit"), "inner"
        )
        .groupBy("notice_id", "license", "template")
        .agg(F.round(F.sum(F.col("own_unit") * F.col("unit")), 6).alias("similarity"))
    )
    best_matches = get_max_row_per_key(
        similarities, ["notice_id", "license"], ["similarity", "template"]
    )
    return best_matches.select("notice_id", *_MATCH_COLUMNS, "template")


def _with_template_hash(templates: DataFrame) -> DataFrame:
    distinct_templates = (
        templates.filter("license is not null").select("license", "text").distinct()
    )
    return distinct_templates.withColumn("template", F.xxhash64("license", "text"))


def _extract_notices(text: Column, is_license: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        return let(
            F.lower(passage),
            lambda lower: F.exists(
                F.lit(list(_LICENSE_KEYWORDS)),
                lambda keyword: F.contains(lower, keyword),
            ),
        )

    def extract_passages(delimiter: str) -> Column:
        """Return the segments that contain a keyword, both individually and as consecutive runs."""
        segments = F.transform(
            F.split(text, delimiter),
            lambda segment: F.replace(segment, F.lit("\n"), F.lit(" ")),
        )
        # Segments without letters, such as a bare comment marker, do not end a run.
        masked = F.transform(
            segments,
            lambda segment: F.when(has_keyword(segment), segment).when(
                segment.rlike(r"\p{L}"), F.lit("")
            ),
        )
        runs = F.transform(
            F.split(F.array_join(masked, "\n"), "\n\n+"),
            lambda run: F.btrim(run, F.lit("\n")),
        )
        return let(
            runs,
            lambda passages: F.concat(
                passages,
                F.flatten(F.transform(passages, lambda run: F.split(run, "\n"))),
            ),
        )

    comments = F.filter(
        F.regexp_extract_all(text, F.lit(_COMMENT_PATTERN), 0), has_keyword
    )
    # A line break may wrap a sentence or end it, so both interpretations are scored.
    delimiters = (
        _PARAGRAPH_END_PATTERN,
        "\n",
        f"{_SENTENCE_END_PATTERN}|{_PARAGRAPH_END_PATTERN}",
        f"{_SENTENCE_END_PATTERN}|\n",
    )
    candidates = F.when(
        has_keyword(text), F.concat(comments, *map(extract_passages, delimiters))
    ).otherwise(F.array())
    return F.array_remove(
        F.array_compact(F.array_union(candidates, F.array(F.when(is_license, text)))),
        "",
    )


def _compute_term_frequencies(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Return each hashed `term` with its sublinear term frequency `tf`, partitioned by `keys`."""

    def build_terms(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    exploded_df = df.repartition(*keys).select(
        *keys, F.explode(let(words, build_terms)).alias("term")
    )
    return exploded_df.groupBy(*keys, F.xxhash64("term").alias("term")).agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each distinct set of notices, keyed by `evidence`."""
    with Scratch(files.sparkSession) as scratch:
        distinct_notices = files.select(
            "evidence", F.explode("notices").alias("notice")
        ).distinct()
        notices = scratch.keep(
            distinct_notices.withColumn("notice_id", F.unhex(F.md5("notice")))
        )
        scores = compute_template_similarities(
            notices.select("notice_id", "notice").distinct(), templates
        )
        scores = scores.filter(F.col("similarity") >= min_similarity)
        scores = scores.withColumn("grants", F.col("license") != PROPRIETARY)
        order_by = ["grants", "similarity", "license"]
        scored_notices = salted_join(
            notices.drop("notice"),
            get_max_row_per_key(scores, ["notice_id"], order_by),
            ["notice_id"],
        )
        matches = _drop_subsumed_matches(
            get_max_row_per_key(scored_notices, ["evidence", "template"], order_by),
            templates,
        )
        return materialize(
            get_max_row_per_key(matches, ["evidence"], order_by).select(
                "evidence", "grants", *_MATCH_COLUMNS
            )
        )


def _drop_subsumed_matches(matches: DataFrame, templates: DataFrame) -> DataFrame:
    """Drop matches whose `template` is contained in another license's template matched by the same `evidence`."""
    normalized_text = F.array_join(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0), " "
    )
    template_texts = _with_template_hash(templates).select(
        "template", F.concat(F.lit(" "), normalized_text, F.lit(" ")).alias("wording")
    )
    joined_df = salted_join(matches, template_texts, ["template"])
    grouped_df = joined_df.groupBy("evidence").agg(
        F.collect_list(F.struct("grants", *_MATCH_COLUMNS, "wording")).alias("matches")
    )

    def is_not_subsumed(candidate: Column) -> Column:
        def subsumes_candidate(other: Column) -> Column:
            differs = (other.license != candidate.license) & (
                other.wording != candidate.wording
            )
            return differs & other.grants & F.contains(other.wording, candidate.wording)

        return ~F.exists("matches", subsumes_candidate)

    return grouped_df.select(
        "evidence", F.inline(F.filter("matches", is_not_subsumed))
    ).drop("wording")


def _find_nearest_license_files(files: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Return the nearest license file, as a struct, for each (`repo`, `folder`) that contains or inherits one."""
    license_files = files.filter("is_license").select(
        "repo", F.col("folder").alias("ancestor"), "path", "evidence"
    )
    classified_files = salted_join(
        license_files, declared_df, ["evidence"], "left"
    ).fillna({"license": UNRECOGNISED})
    folder_licenses = get_max_row_per_key(
        classified_files,
        ["repo", "ancestor"],
        ["grants", "similarity", "license", "path"],
    )
    folder_licenses = folder_licenses.select(
        "repo", "ancestor", F.struct(*_MATCH_COLUMNS, "path").alias("found")
    )

    def build_ancestor_paths(parts: Column) -> Column:
        return F.transform(
            parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/")
        )

    folders = files.select("repo", "folder").distinct()
    ancestors = folders.withColumn(
        "ancestor", F.explode(let(F.split("folder", "/"), build_ancestor_paths))
    )
    # An ancestor's path is a prefix of its descendants' paths, so the one that sorts last is the nearest.
    nearest_df = get_max_row_per_key(
        salted_join(ancestors, folder_licenses, ["repo", "ancestor"]),
        ["repo", "folder"],
        ["ancestor"],
    )
    return nearest_df.select("repo", "folder", "found")


def _folder(path: Column) -> Column:
    """Return the normalized parent directory: '/a/b' for 'a/b/c.txt' or './a//b/c.txt', and '' for the root."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), path), r"/\.?(?=/)", "")
    return F.regexp_replace(normalized_path, r"/[^/]*+\z", "")
