"""Tests for boilerplate removal based on per-site line frequency. All URLs are fictitious."""

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pagelake.llm import boilerplate, jobs
from pagelake.llm.boilerplate import (
    find_boilerplate_lines,
    extract_host,
    remove_boilerplate,
)
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from tests.support import read_rows

PAGES_SCHEMA = "page_id long, url string, text string"


def test_removes_only_lines_repeated_within_same_site(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, "http://a.example/1", "menu\nhalf\n\nown\nown\n menu \r"),
        (2, "https://A.example:8080/2", f"half\n\n{long_text}\nmenu"),
        (None, "http://a.example/3", "menu\n"),
        (4, "http://a.example/4", None),
        (5, "http://b.example/", "menu\nalone"),
        (6, None, "menu"),
        (7, "no host", "menu"),
        *[(8, "http://c.example/", "twin")] * 2,
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_sorted_rows(remove_boilerplate(pages_df, max_ratio=0.5)) == [
        (None, "a.example", 2, 1, ""),
        (1, "a.example", 6, 2, "half\n\nown\nown"),
        (2, "a.example", 30_003, 1, f"half\n\n{long_text}"),
        (4, "a.example", 0, 0, ""),
        (5, "b.example", 2, 0, "menu\nalone"),
        (6, None, 1, 0, "menu"),
        (7, None, 1, 0, "menu"),
        *[(8, "c.example", 1, 1, "")] * 2,
    ]
    assert collect_sorted_rows(find_boilerplate_lines(pages_df, max_ratio=0.5)) == [
        ("a.example", "menu", 3, 4),
        ("c.example", "twin", 2, 2),
    ]


def test_extract_host_lowercases_and_strips_userinfo_and_port(spark):
    urls = [
        "HTTP://me@WWW.Site.example.:80/a?b=//c",
        "//site.example#top",
        "http://[::1]:8/",
        "/a",
    ]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert collect_sorted_rows(hosts_df) == [
        (None,),
        ("[::1]",),
        ("site.example",),
        ("www.site.example",),
    ]


def test_extracts_only_visible_text(spark):
    markup = """<!DOCTYPE html><title>A &amp; B</title><script>x = "</p>";</script><!-- <p>no -->
        <P class="a">one <b>bo</b>ld<br/>1 < 2</p><style>p{}</STYLE><li>&copy; end<script>open"""
    cases = {
        markup: "A & B\none bold\n1 < 2\n© end",
        f"&#{'9' * 5000};": "\ufffd",
        '<a title="a > b" href="x">link</a>': "link",
        "a<i alt = '<p><!--' b=it's>b</i><p-card>c<p title='>'>d<a cut=\"off": "abc\nd",
        "<a " + 'x="<a" ' * 200_000 + ">" + " " * 2_000_000 + "long": "long",
        None: "",
    }
    pages_df = spark.createDataFrame(
        [(page_id, "", html) for page_id, html in enumerate(cases)], PAGES_SCHEMA
    )
    rows = collect_sorted_rows(
        boilerplate.page_texts(pages_df.withColumnRenamed("text", "html"))
    )
    assert [text for *_, text in rows] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            remove_boilerplate(spark.createDataFrame([], PAGES_SCHEMA), 0.5)
        )
        == []
    )


class VisibleLineParser(HTMLParser):
    """Reference implementation that extracts visible lines with the standard library HTML parser."""

    def __init__(self, markup: str):
        super().__init__()
        self.text = ""
        self.feed(markup)
        self.close()
        self.lines = [line.strip() for line in self.text.split("\n") if line.strip()]

    def handle_endtag(self, tag, *_):
        self.text += "\n" * (
            tag not in ("a", "b", "em", "i", "img", "script", "span", "style")
        )

    handle_starttag = handle_endtag

    def handle_data(self, data):
        self.text += data * (self.cdata_elem not in ("script", "style"))


def test_job_matches_brute_force(spark, sample_dir):
    pages = [
        (
            row["page_id"],
            urlsplit(row["url"]).hostname,
            VisibleLineParser(row["html"]).lines,
        )
        for row in read_rows(sample_dir, "pages")
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    boilerplate_lines = {
        key
        for key, n in pages_per_line.items()
        if n > 1 and n / pages_per_host[key[0]] > 0.05
    }
    expected = [
        (
            page_id,
            "\n".join(line for line in lines if (host, line) not in boilerplate_lines),
        )
        for page_id, host, lines in pages
    ]
    cleaned_df = jobs.site_boilerplate(spark, sample_dir)
    assert boilerplate_lines and collect_sorted_rows(
        cleaned_df, "page_id", "text"
    ) == sorted(expected)
