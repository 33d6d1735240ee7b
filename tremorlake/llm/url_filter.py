"""Allow or block pages by URL, using rule lists and blocklists of any size."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.binding import let
from tremorlake.functions.names import column, unique_temp_names
from tremorlake.llm.bloom_cascade import MAX_CASCADE_KEYS, filter_listed_keys
from tremorlake.llm.columns import with_struct_fields

# Keywords in the domain names of gambling, pharmacy, adult, spam and advertising sites.
SUSPECT_WORDS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# Maximum DNS host length and rule path length. These bound the number of distinct rule shapes.
_MAX_HOST_CHARS, _MAX_PATH_CHARS = 253, 2048
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_BLOCKLIST_KIND = "listed"


def split_url(url: Column) -> Column:
    """Parse a URL into a (`host`, `path`) struct. Both are empty if the URL is null or has no `://`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased and any
    port or username retained. The path extends from there to the next `?` or `#`.
    """
    url = F.coalesce(url, F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))
    return F.struct(
        host.alias("host"), F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path")
    )


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    cascade_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Add `host`, `path`, the applied `rule`, the `listed_domain` if any, and the `verdict` (allow or block).

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match wins; ties go to the longer host, then to block. If no rule
    matches, a page is blocked when its host is a `domain` in the `blocklist` or a subdomain of one.

    Each URL is expanded into the few lookup keys that could match a rule or blocklisted domain. A Bloom
    filter cascade over the keys of all pages gives an exact membership test, so pages are neither
    joined nor shuffled and a hot host adds no cost.

    A URL that is null or has no `://` matches nothing and is allowed. A null rule path is treated as empty.
    Rules without a host or verdict, and empty domains, are ignored; duplicates count once. An unknown
    verdict or an entry over the length limits raises ValueError. Pages are evaluated independently.
    Existing columns with the output names are replaced. Empty input gives an empty result.
    """
    entries = _union_rules_and_blocklist(rules, blocklist)
    shapes = (
        entries.select("kind", F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    (keys_col,) = unique_temp_names(pages.columns, "keys")
    keyed_df = with_struct_fields(pages, split_url(column(url_col))).withColumn(
        keys_col, _build_url_lookup_keys(sorted(shapes))
    )
    entry_keys = entries.select(
        _build_lookup_key(F.col("kind"), F.col("host"), F.col("path")).alias("key")
    )
    matched_df = filter_listed_keys(
        keyed_df, keys_col, entry_keys, cascade_keys
    ).withColumn(keys_col, F.transform(keys_col, _to_precedence_struct))

    rule = F.array_max(F.filter(keys_col, lambda entry: entry.kind != _BLOCKLIST_KIND))
    domain = F.array_max(
        F.filter(keys_col, lambda entry: entry.kind == _BLOCKLIST_KIND)
    ).text
    verdict = F.coalesce(rule.kind, F.when(domain.isNull(), "allow").otherwise("block"))
    return matched_df.withColumns(
        {"rule": rule.text, "verdict": verdict, "listed_domain": domain}
    ).drop(keys_col)


def find_suspect_domains(
    pages: DataFrame, words: Sequence[str] = SUSPECT_WORDS, url_col: str = "url"
) -> DataFrame:
    """Build a blocklist of each page `domain` whose first label has one of `words` as a hyphen-delimited part.

    Hosts are trimmed to start at the rightmost matching label, so all their subdomains are covered.
    Top-level domains are never listed.
    """
    keywords = F.lit(list(words)).cast("array<string>")
    reversed_labels = F.reverse(F.split("host", r"\."))
    is_suspect = F.transform(
        reversed_labels,
        lambda label, i: (i > 0) & F.arrays_overlap(F.split(label, "-"), keywords),
    )
    hosts = pages.select(split_url(column(url_col)).host.alias("host")).distinct()
    domains = hosts.select(
        _host_suffix(F.col("host"), F.array_position(is_suspect, True)).alias("domain")
    )
    return domains.filter(F.length("domain").between(1, _MAX_HOST_CHARS)).distinct()


def _union_rules_and_blocklist(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Union rules and blocklisted domains into validated (`kind`, `host`, `path`) entries."""
    is_known = F.col("verdict").isin("allow", "block").alias("known")
    rule_df = rules.select(
        F.col("verdict").alias("kind"),
        "host",
        F.coalesce("path", F.lit("")).alias("path"),
        is_known,
    )
    domain_df = blocklist.select(
        F.lit(_BLOCKLIST_KIND), "domain", F.lit(""), F.lit(True)
    )
    entries = (
        rule_df.union(domain_df)
        .filter("kind is not null and host != ''")
        .withColumn("host", _ascii_lower(F.col("host")))
    )
    too_long = (F.length("host") > _MAX_HOST_CHARS) | (
        F.length("path") > _MAX_PATH_CHARS
    )
    if invalid_row := entries.filter(too_long | ~F.col("known")).first():
        raise ValueError(
            f"not a usable entry: {invalid_row.kind} {invalid_row.host[:80]}{invalid_row.path[:80]}"
        )
    return entries.drop("known")


def _build_url_lookup_keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Build a lookup key for each entry shape (kind, host label count, path length) the URL can be truncated to."""
    kinds, n_labels, lengths = ([shape[i] for shape in shapes] for i in range(3))
    all_shapes = F.arrays_zip(
        F.lit(kinds).cast("array<string>").alias("kind"),
        F.lit(n_labels).cast("array<int>").alias("n_labels"),
        F.lit(lengths).cast("array<int>").alias("length"),
    )

    def filter_shapes(limit: Column) -> Column:
        return F.filter(
            all_shapes,
            lambda shape: (shape.n_labels <= limit.n_labels)
            & (shape.length <= limit.length),
        )

    def build_key(shape: Column) -> Column:
        return _build_lookup_key(
            shape.kind,
            _host_suffix(F.col("host"), shape.n_labels),
            F.left("path", shape.length),
        )

    url_shape = F.struct(
        F.size(F.split("host", r"\.")).alias("n_labels"),
        F.length("path").alias("length"),
    )
    return F.transform(let(url_shape, filter_shapes), build_key)


def _host_suffix(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels.cast("int"))


def _build_lookup_key(kind: Column, host: Column, path: Column) -> Column:
    # '#' is a safe delimiter because it never appears in a URL's host or path.
    return F.concat_ws("#", kind, host, path)


def _to_precedence_struct(key: Column) -> Column:
    """Convert a lookup key to a struct that sorts by rule precedence."""
    kind, host, path = (
        F.split_part(key, F.lit("#"), F.lit(part)) for part in (1, 2, 3)
    )
    text = F.concat(host, path)
    return F.struct(
        F.length(text), F.length(host), kind.alias("kind"), text.alias("text")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
