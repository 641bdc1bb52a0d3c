"""Remove the lines that a site repeats on a large share of its pages, such as menus and footers.

Line frequency is computed per host, so boilerplate on one site does not affect other sites.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from pagelake.llm.frames import (
    join_null_safe,
    map_slices,
    hint_shuffle_hash,
    text_hash,
    sanitize_text,
)
from pagelake.operators.groups import join_summary
from pagelake.storage.paths import ScratchDir, stage

_PAGE_KEY = ["page_id", "host", "text_hash"]
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_WHITE_SPACE = " \t\x0b\x0c\r"

# The HTML elements that start or end a line of text.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "head|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# A tag ends at the first `>` outside a quoted attribute value, or at the end of the input.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
_BLOCK_NAME_PATTERN = rf"/?(?:{_BLOCK_TAGS})[\s/>]"
# Both patterns start with a literal `<`, so no alternatives are tried in plain text. The first
# matches all markup and captures block tags in groups 2 and 3.
_MARKUP_PATTERN = rf"<(?is:{_HIDDEN_CONTENT_PATTERN}|(?={_BLOCK_NAME_PATTERN})(?<=(<))({_TAG_TAIL_PATTERN})|[/!?]?[a-z]{_TAG_TAIL_PATTERN})"
_BLOCK_TAG_PATTERN = rf"<(?i:(?={_BLOCK_NAME_PATTERN}){_TAG_TAIL_PATTERN})"
# A numeric entity far outside the Unicode range, which may have too many digits to parse as an int.
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{99,};?")


def page_texts(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the visible `text` of each page's `html`, one block per line.

    Tags, scripts, styles and comments are stripped in the JVM. Python then decodes HTML entities,
    for which Spark has no built-in function, and drops blank lines.
    """

    def decode(page_ids: pa.Array, urls: pa.Array, texts: pa.Array):
        return page_ids, urls, [_unescape_lines(text) for text in texts.to_pylist()]

    with_block_tags = regexp_replace(sanitize_text("html"), _MARKUP_PATTERN, "$2$3")
    stripped = regexp_replace(with_block_tags, _BLOCK_TAG_PATTERN, "\n")
    stripped_pages = pages.select(
        col("page_id").cast("long"), "url", stripped.alias("text")
    )
    return map_slices(stripped_pages, decode, "page_id long, url string, text string")


def _unescape_lines(escaped: str) -> str:
    text = html.unescape(_OVERLONG_ENTITY_PATTERN.sub("\ufffd", escaped))
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if absent."""
    return nullif(
        rtrim(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(".")), lit("")
    )


def find_boilerplate_lines(pages: DataFrame, max_ratio: float) -> DataFrame:
    """Return each `host` and `line` that appears on more than `max_ratio` of the host's pages.

    `n_pages` counts the pages containing the line, and `host_pages` is the host's total. A line
    that appears on only one page is never boilerplate, however small the site.
    """
    page_lines = _with_lines(pages)
    exploded = page_lines.select("host", inline(arrays_zip("digests", "trimmed")))
    boilerplate = exploded.toDF("host", "digest", "line").join(
        _find_frequent_lines(page_lines, max_ratio), ["host", "digest"]
    )
    return boilerplate.drop("digest").distinct()


def remove_boilerplate(pages: DataFrame, max_ratio: float) -> DataFrame:
    """Return `page_id`, `host`, `n_lines`, `n_removed` and the cleaned `text` of every page.

    `pages` needs `page_id`, `url` and `text`, and is scanned twice. Text is split on line feeds and
    lines are trimmed for comparison. A line counts once per page. Blank lines and lines at exactly
    `max_ratio` are kept, and pages without a host are unchanged. Null or empty text has no lines
    but still counts as a page, as does each duplicate row.
    """
    page_lines = _with_lines(pages)
    with ScratchDir(pages.sparkSession, "boilerplate") as scratch:
        page_digests = scratch.stage(page_lines.select(*_PAGE_KEY, "digests"))
        frequent_lines = scratch.stage(_find_frequent_lines(page_digests, max_ratio))
        exploded = page_digests.select(
            *_PAGE_KEY, posexplode("digests").alias("place", "digest")
        )
        matches = exploded.join(
            hint_shuffle_hash(frequent_lines), ["host", "digest"], "left_semi"
        )
        removals = stage(
            matches.groupBy(*_PAGE_KEY).agg(collect_set("place").alias("dropped")),
            "drops",
        )

    drop_positions = coalesce("dropped", array().cast("array<int>"))
    keep_positions = array_except(
        transform("lines", lambda _, pos: pos), drop_positions
    )
    return join_null_safe(
        page_lines, hint_shuffle_hash(removals), _PAGE_KEY, "left"
    ).select(
        "page_id",
        "host",
        size("lines").cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_removed"),
        array_join(
            transform(keep_positions, lambda pos: col("lines")[pos]), "\n"
        ).alias("text"),
    )


def _find_frequent_lines(pages: DataFrame, max_ratio: float) -> DataFrame:
    """Return `host`, `digest`, `n_pages` and `host_pages` for each boilerplate line."""
    host_totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    line_digests = pages.select(
        "host", explode(array_distinct("digests")).alias("digest")
    ).dropna()
    line_counts = line_digests.groupBy("host", "digest").agg(
        count("*").alias("n_pages")
    )
    repeated_lines = join_summary(
        line_counts.filter("n_pages > 1"), host_totals, ["host"]
    )
    return repeated_lines.filter(col("n_pages") / col("host_pages") > max_ratio)


def _with_lines(pages: DataFrame) -> DataFrame:
    """Split pages into `lines`, `trimmed` lines and the `digests` shuffled instead of the text."""
    texts = pages.select("page_id", extract_host("url").alias("host"), sanitize_text())
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    trimmed = transform("lines", lambda line: btrim(line, lit(_WHITE_SPACE)))
    digests = transform("trimmed", lambda line: when(line != "", xxhash64(line)))
    return (
        texts.select("page_id", "host", text_hash(), lines.alias("lines"))
        .withColumn("trimmed", trimmed)
        .withColumn("digests", digests)
    )
