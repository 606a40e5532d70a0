from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, data_dir, collect_sorted_rows
from tillwise.plans import profiles
from tillwise.sources import files, pages, storage, tables

# Synthetic strings covering serialization edge cases.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "tab\there",
    "two\nlines",
    "crlf\r\nend",
    "back\\slash\\",
    "#",
    "null",
    "Ёлка 🙂",
    None,
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_versioned_table_round_trip(table, tmp_path, file_format):
    rows = [
        (text, i, 0.1 + 0.2, datetime(2019, 3, 1, 2, 3, 4, 567891))
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    written_df = files.write_versioned_table(
        table(rows, "text string, i int, x double, at timestamp_ntz"),
        str(tmp_path),
        file_format,
    )
    assert_same_rows(written_df, rows, tolerance=0)


@pytest.mark.parametrize("name", tables.SCHEMAS)
def test_declared_schemas_match_parquet_column_order_and_types(spark, name):
    parquet_df = tables.read_parquet(
        spark, tables.table_path(data_dir("sf0.001"), name)
    )
    assert tables.load(spark, data_dir("sf0.001"), name).dtypes == parquet_df.dtypes


def test_read_latest_version_skips_incomplete_versions(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="no index has been saved"):
        files.read_latest_version(spark, str(tmp_path), what="index")
    for version in (1, 2):
        files.write_versioned_table(table([(version,)], "n int"), str(tmp_path))
    Path(storage.new_version_path(str(tmp_path))).mkdir()
    assert collect_sorted_rows(files.read_latest_version(spark, str(tmp_path))) == [
        (2,)
    ]


def test_malformed_lines_raise_or_are_dropped(spark, tmp_path):
    # Synthetic input with intentionally malformed lines.
    (tmp_path / "pairs.tsv").write_text(
        "id\ttext\n1\tgood\nx\tbad id\n3\n4\ttoo\tmany\n5\t\n"
    )
    read_args = spark, str(tmp_path / "pairs.tsv"), "id int, text string", "\t"
    assert collect_sorted_rows(files.read_delimited(*read_args, drop_bad=True)) == [
        (1, "good")
    ]
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        files.read_delimited(*read_args).collect()


def test_header_schema_mismatch_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        files.read_delimited(
            spark, str(tmp_path / "swapped.csv"), "a int, b int"
        ).collect()


def test_word_vectors_round_trip(spark, table, tmp_path):
    rows = [(token, [1e-7, -0.1, 3.0]) for token in ('"', "#", "null", "nan", "été")]
    files.write_word_vectors(
        table(rows, "token string, vec array<double>"), f"{tmp_path}/vectors"
    )
    assert_same_rows(
        files.read_word_vectors(spark, f"{tmp_path}/vectors", dimension=3),
        rows,
        tolerance=0,
    )
    with pytest.raises(Exception, match="expected 4 numbers"):
        files.read_word_vectors(spark, f"{tmp_path}/vectors", dimension=4).collect()


def test_cluster_requires_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(stub_session)


def test_page_records_handle_malformed_html(table, tmp_path):
    # Synthetic pages with intentionally malformed HTML.
    malformed_html = """<TITLE> Tom &amp; Jérry </TITLE><!-- <h1>no</h1> --><script>"<a href='/no'>"</script>
        <h1>Big <b>news</b></h1><a href=" /a?x=1&amp;y=2 ">one</a><a href="//other/x">skip</a><a name="top">skip</a>
        <li><a href="/b">two</li>after<![odd]><a href="/b">three<a href="/cut"""
    rows = [
        (1, "https://u@host:8/p?q#f", malformed_html),
        (2, None, None),
        (3, "no-scheme", "<a href='/x'>x</a>" * 20 + "<h1>end &copy"),
    ]
    records_df = pages.publish_page_records(
        table(rows, "page_id bigint, url string, html string"), str(tmp_path)
    )
    expected_links = [
        "https://u@host:8/a?x=1&y=2",
        "https://u@host:8/b",
        "https://u@host:8/b",
    ]
    assert_same_rows(
        records_df.drop("url"),
        [
            (1, "Tom & Jérry", "Big news", ["one", "two", "three"], expected_links),
            (2, None, None, [], []),
            (3, None, "end ©", ["x"] * 15, ["/x"] * 15),
        ],
    )
    assert any(
        "Jérry" in part.read_text(encoding="utf-8")
        for part in tmp_path.glob("pages/*/*.json")
    )
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in tmp_path.glob("links/*/*.json")
        )
        == 18
    )


def test_list_fields_select_by_class(table):
    page_df = table(
        [("", '<td class="cast x"> Ann </td><td>no</td><td class="cast">Bo</td>')],
        "url string, html string",
    )
    record = pages.extract_html_records(
        page_df, {"born": "time"}, {"cast": "td.cast"}
    ).first()
    assert (record.born, record.cast) == (None, ["Ann", "Bo"])


def test_selectors_support_attributes_ids_and_descendants(table):
    html = """<time datetime="PT2H">2 h</time><a title="outside">x</a><div id="cast" class="wide list"><img src="p.png">
        <ul><li><a title=" Ann ">A</a><li><a>untitled</a><li><a title="Bo">B</a></ul></div><li><a title="after">y</a>"""
    fields = {
        "runtime": "time@datetime",
        "poster": "div#cast.list img@src",
        "absent": "#crew a",
    }
    page_df = table([("", html)], "url string, html string")
    records_df = pages.extract_html_records(
        page_df, fields, {"cast": "#cast li a@title"}
    )
    assert collect_sorted_rows(records_df, *fields, "cast") == [
        ("PT2H", "p.png", None, ["Ann", "Bo"])
    ]


def test_nested_record_fields_are_scoped_to_their_element(spark, table, tmp_path):
    # Synthetic pages with intentionally malformed HTML.
    menu_html = """<HTML LANG=" dé "><meta name=x><meta CHARSET=utf-8>
        <div class="adx">no</div><div class="x ad">A&amp;<b>B</b>
        <script>no</script></div><nav><ul><li>plain<li><a>bare</a><a href="/second">no</a>
        <li><a href=" /a?x&amp;y ">é</a><ul><li><a href="">inner</a></ul></ul></nav><nav><li><a href="/no">no</a></nav>
        <h1>no</h1><article><a>1</a><article><h1> Head </h1><a>2</a></article></article>
        <a>no</a><article><a>3<a href="/cut"""
    rows = [
        (1, None, menu_html),
        (2, None, None),
        (3, None, "<html><html lang=no><nav></nav><nav><li><a>no</a></nav>"),
    ]
    table(rows, "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    page_fields = ("dé", "utf-8", "A&B", "Head", 3)
    menu_items = [
        (1, None, None),
        (2, "bare", None),
        (3, "é", "/a?x&y"),
        (4, "inner", ""),
    ]
    assert_same_rows(
        profiles.page_nested_records(spark, str(tmp_path), f"{tmp_path}/out"),
        [(1, *item, *page_fields) for item in menu_items]
        + [(page_id, 0, *[None] * 6, 0) for page_id in (2, 3)],
    )
    lines = [
        line
        for part in tmp_path.glob("out/pages/*/*.json")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert len(lines) == 3 and any(
        '{"label":"é","href":"/a?x&y"}' in line for line in lines
    )
