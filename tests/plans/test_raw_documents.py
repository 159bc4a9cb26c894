"""Raw document parsing matches Python's ``json``, for whole files or blocks, and never drops data silently.

All documents are synthetic, and many are deliberately corrupted.
"""

import json
import os
import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from skyledger.operators.quarantine import open_quarantine
from skyledger.plans.lake.documents import (
    document_faults,
    document_rows,
    parse_documents,
    parse_outlines,
)
from skyledger.plans.lake.drift import schema_drift
from skyledger.plans.lake.inventory import with_sections
from skyledger.plans.lake.outlines import outline_files
from skyledger.plans.lake.reconciliation import AUDIT_METRICS, reconcile
from skyledger.plans.warehouse.refresh import IntegrityError
from skyledger.plans.weather.star import read_weather_facts
from skyledger.sources.listing import list_files
from skyledger.streaming import star_loads
from tests.builders import (
    START,
    to_response_body,
    asteroid,
    feeds,
    make_lake_file,
    proton,
    make_story,
    table,
    tag,
)
from tests.comparison import at, rows

TEXTS = [
    "articles",
    "blogs",
    "",
    "[k",
    " [1,2]",
    '"[',
    '{"a": [1]}',
    "\\",
    '\\",',
    "],[",
    "é\n🚀",
    "a.b",
]


def random_json(rng, kind=None, depth=0):
    """Generate JSON text with random whitespace, duplicate keys and strings that resemble JSON."""

    def pad(text):
        return rng.choice(["", "", " ", "\r\n\t"]) + text + rng.choice(["", "", " \n"])

    def random_string():
        return json.dumps(rng.choice(TEXTS), ensure_ascii=rng.random() < 0.5)

    kind = kind or rng.choice(
        "[[[[{{st" if depth == 1 else "[{{{st" if depth < 4 else "st"
    )
    if kind == "s":
        return pad(random_string())
    if kind == "t":
        return pad(rng.choice(["null", "true", "false", "0", "-1.50", "2E+3"]))
    values = [
        random_json(rng, depth=depth + 1)
        for _ in range(rng.randrange(6 if depth < 2 else 3))
    ]
    if kind == "[":
        return pad(f"[{','.join(values) or pad('')}]")
    members = [f"{pad(random_string())}:{value}" for value in values] + [
        f'"title": {random_string()}'
    ] * (depth == 2)
    return pad(f"{{{','.join(members) or pad('')}}}")


def random_documents(count):
    """Yield random JSON documents, mostly objects. About a third have a few characters mutated."""
    rng = random.Random(count)
    for _ in range(count):
        text = random_json(rng, rng.choice("{{{{{{{{[st"))
        if rng.random() < 1 / 3:
            offset = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *',]}[{":\\\t\f0', ',"done":true}'])
            text = text[:offset] + replacement + text[offset + rng.randrange(2) :]
        yield text


def reference_parse_bundle(text):
    """Parse a news bundle with ``json``. Return ``(None, members)`` on success or ``(reason, {})`` on failure."""
    try:
        bundle = json.loads(text)
    except ValueError:
        return ("malformed" if text else "empty"), {}
    # An unpaired surrogate cannot be encoded as UTF-8, so it is read back as a question mark.
    bundle = json.loads(json.dumps(bundle, ensure_ascii=False).encode(errors="replace"))
    return (None, bundle) if isinstance(bundle, dict) else ("wrong_shape", {})


def write_files(base_dir, dataset, bodies):
    partition_dir = base_dir / f"dataset={dataset}" / "collector_id=1"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for mtime_offset, (name, body) in enumerate(bodies.items()):
        (partition_dir / name).write_bytes(
            body if isinstance(body, bytes) else to_response_body(body).encode()
        )
        os.utime(partition_dir / name, (START.timestamp() + mtime_offset,) * 2)


def test_parse_errors_and_section_counts_match_python_json(spark):
    bodies = list(random_documents(3000))
    files_df = table(
        spark,
        "lake_files",
        [make_lake_file(file_id, "news", body) for file_id, body in enumerate(bodies)],
    )
    actual_rows = (
        with_sections(files_df)
        .orderBy("file_id")
        .select("reason", "sections")
        .collect()
    )
    assert (
        min(Counter(reason for reason, _ in actual_rows if reason != "empty").values())
        > 300
    )
    for body, (reason, sections) in zip(bodies, actual_rows, strict=True):
        expected_reason, members = reference_parse_bundle(body)
        expected_sections = [
            (name, len(value))
            for name, value in members.items()
            if isinstance(value, list)
        ]
        assert (reason, list(map(tuple, sections))) == (
            expected_reason,
            expected_sections,
        ), body


@pytest.mark.parametrize("block_bytes", [1, 13, 2**20])
def test_items_and_errors_match_python_json_for_any_block_size(
    spark, tmp_path, block_bytes
):
    texts = [*random_documents(150), "", '\N{BYTE ORDER MARK}{"a": [1, 2, 3, 4, 5]}']
    bodies = {str(index): body for index, body in enumerate(texts)}
    write_files(tmp_path, "news", bodies)
    expected_items, expected_errors = [], []
    for name, body in bodies.items():
        reason, members = reference_parse_bundle(body)
        section_items = [
            (key, item)
            for key, value in members.items()
            if isinstance(value, list)
            for item in value
        ]
        titles = [
            (key, item.get("title", "") if isinstance(item, dict) else None)
            for key, item in section_items
        ]
        expected_items += [
            (name, pos, *category_and_title)
            for pos, category_and_title in enumerate(titles)
        ]
        expected_errors += [
            (name, "not_a_list")
            for value in members.values()
            if not isinstance(value, list)
        ]
        expected_errors += [(name, reason)] if reason else []

    listing = list_files(spark, [str(tmp_path)])
    parsed_dfs = [
        parse_outlines(outlines_df, "news")
        for outlines_df in outline_files(listing, block_bytes)
    ]
    assert len(parsed_dfs) == (1 if block_bytes == 2**20 else 2)
    file_names = {
        file_id: name
        for df in parsed_dfs
        for file_id, name in rows(df.select("file_id", "file_name"))
    }
    actual_items = rows(
        reduce(DataFrame.union, map(document_rows, parsed_dfs)).select(
            "file_id", "pos", "category", "title"
        )
    )
    assert Counter(
        (file_names[file_id], *rest) for file_id, *rest in actual_items
    ) == Counter(expected_items)
    actual_errors = rows(
        reduce(DataFrame.union, map(document_faults, parsed_dfs)).select(
            "arrival.origin_id", "reason"
        )
    )
    assert Counter(
        (file_names[file_id], reason) for file_id, reason in actual_errors
    ) == Counter(expected_errors)


def test_long_or_deeply_nested_values_do_not_drop_entries(spark):
    extreme_values = [
        json.dumps("x" * 21_000_000),
        "9" * 10**6,
        "[" * 50_000 + "]" * 50_000,
        json.dumps({"k" * 60_000: 1}),
    ]
    documents = {
        "neo": ([asteroid("A", extra="here"), asteroid("B")], "document.name"),
        "news": (
            {"c" * 60_000: [make_story("A", extra="here"), make_story("B")]},
            "document.title",
        ),
        "weather": (
            {"protons": [{**proton(0, "A"), "extra": "here"}, proton(0, "B")]},
            "document.protons.flux",
        ),
    }
    for dataset, (content, field_path) in documents.items():
        files = [
            make_lake_file(
                1, dataset, to_response_body(content).replace('"here"', value)
            )
            for value in extreme_values
        ]
        parsed_df = parse_documents(table(spark, "lake_files", files), dataset)
        assert parsed_df.selectExpr("reason", "entries", field_path).collect() == [
            (None, 2, ["A", "B"])
        ] * len(extreme_values)


def test_rejects_only_the_item_exceeding_variant_size_limit(spark):
    body_expr = """concat('{"a": [{}], "b": [{"title": "', repeat('x', int(id)), '"}, {"title": "small"}]}') AS body"""
    size_df = spark.range(135_000_000, 135_000_001, numPartitions=1)
    parsed_df = parse_documents(
        size_df.selectExpr(
            "1L AS file_id", "now() AS fetched_at", "'news' AS dataset", body_expr
        ),
        "news",
    )
    materialized_df = spark.createDataFrame(parsed_df.toArrow())
    assert rows(document_rows(materialized_df).select("pos", "title")) == [
        (0, ""),
        (2, "small"),
    ]
    assert rows(document_faults(materialized_df).select("arrival.pos", "reason")) == [
        (1, "entry_too_large")
    ]


def test_split_and_unsplit_snapshots_produce_same_facts_and_rejects(spark, tmp_path):
    mag = [
        ["bz_gsm", "time_tag", "bx_gsm"],
        *([str(n), tag(n // 2) if n % 9 else "?", "1"] for n in range(60)),
        None,
    ]
    protons = [proton(n // 3 * 5, str(n)) if n % 7 else 7 for n in range(30)]
    snapshot = {
        **feeds(range(20, 40)),
        "mag": mag,
        "protons": protons,
        "plasma": {"rows": [1, 2]},
        "other": [1] * 99,
    }
    body = (
        to_response_body({"mag": feeds(range(90, 99))["mag"]})[:-1]
        + ","
        + to_response_body(snapshot)[1:]
    )
    write_files(tmp_path, "weather", {"large": body, "partial": {"protons": protons}})
    unsplit_star, split_star = (
        star_loads.load_weather_documents(str(tmp_path), f"{tmp_path}/{n}", n)
        for n in (2**20, 90)
    )
    assert (
        rows(read_weather_facts(split_star)) == rows(read_weather_facts(unsplit_star))
        and read_weather_facts(unsplit_star).count() > 90
    )
    split_rejects, unsplit_rejects = (
        sorted(star.quarantine.read().collect()) for star in (split_star, unsplit_star)
    )
    assert split_rejects == unsplit_rejects
    assert Counter(row.reason for row in split_rejects) == {
        "time_tag": 18,
        "absent_section": 3,
        "not_a_list": 1,
    }


def test_every_file_section_and_entry_is_loaded_or_quarantined(spark, tmp_path, scorer):
    landing_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "stars"
    neo_files = {
        "first": [asteroid(), asteroid(), None],
        "second": [asteroid(), asteroid("B")],
        "zero": "",
        "object": {},
    }
    news_files = {
        "bundle": {
            "blogs": [make_story(), make_story(published_at="?")],
            "count": "[2]",
        },
        "bytes": b'{"a": ["\xff"]}',
    }
    write_files(landing_dir, "neo", neo_files)
    write_files(landing_dir, "news", news_files)
    write_files(
        landing_dir,
        "weather",
        {"feeds": {"mag": feeds([0, 1])["mag"], "protons": [proton(1, "1"), {}]}},
    )
    write_files(landing_dir, "comets", {"stray": []})

    star_loads.load_all_documents(spark, str(landing_dir), scorer, str(warehouse_dir))
    report_df = reconcile(spark, str(landing_dir), str(warehouse_dir), sole_source=True)
    assert rows(
        report_df.selectExpr("split_part(path, '/', -1)", "status", *AUDIT_METRICS)
    ) == [
        ("bundle", "loaded", 1, 2, 1, 1, 1),
        ("bytes", "malformed", 0, 0, 0, 0, 0),
        ("feeds", "loaded", 2, 4, 3, 1, 2),
        ("first", "loaded", 0, 3, 2, 1, 2),
        ("object", "wrong_shape", 0, 0, 0, 0, 0),
        ("second", "loaded", 0, 2, 2, 0, 2),
        ("stray", "wrong_shape", 0, 0, 0, 0, 0),
        ("zero", "empty", 0, 0, 0, 0, 0),
    ]
    assert rows(reconcile(spark, str(landing_dir), str(warehouse_dir))) == rows(
        report_df
    )
    assert len(list(warehouse_dir.glob("lake/account/[0-9]*"))) == 1
    assert open_quarantine(spark, f"{warehouse_dir}/lake").read().count() == 1


@pytest.mark.parametrize(
    "unloaded",
    ["[", {"blogs": [make_story("Other")]}, {"blogs": [{}]}, {"blogs": 1}, None],
)
def test_reconciliation_fails_on_data_neither_stored_nor_quarantined(
    spark, tmp_path, scorer, unloaded
):
    if unloaded is None:
        write_files(tmp_path, "news", {"elsewhere": {"blogs": [make_story()]}})
        star_loads.load_news_documents(str(tmp_path), scorer, str(tmp_path))
    files_df = table(spark, "lake_files", [make_lake_file(1, "news", unloaded or {})])
    with pytest.raises(
        IntegrityError,
        match="stored or quarantined" if unloaded else "none of the files",
    ):
        reconcile(spark, files_df, str(tmp_path), sole_source=True)


def test_schema_drift_matches_hand_computed_results(spark):
    first_body = (
        '{"a.[\\\\": 1, "k": "lost", "k": [{"x": null}, {"x": "1"}, {}, ['
        + "9" * 5000
        + "]]}"
    )
    files = [
        make_lake_file(1, "news", first_body),
        make_lake_file(2, "news", {"k": True}, hour=1),
        make_lake_file(3, "news", '{"cut": 1'),
    ]
    drift_df = schema_drift(table(spark, "lake_files", files))
    assert rows(drift_df.select("path", "kind", "occurrences", "files", "absent")) == [
        ("$", "object", 2, 2, None),
        ("$.a\\.\\[\\\\", "number", 1, 1, 1),
        ("$.k", "array", 1, 1, 0),
        ("$.k", "boolean", 1, 1, 0),
        ("$.k[]", "array", 1, 1, None),
        ("$.k[]", "object", 3, 1, None),
        ("$.k[].x", "null", 1, 1, 1),
        ("$.k[].x", "string", 1, 1, 1),
        ("$.k[][]", "number", 1, 1, None),
    ]
    time_range_df = drift_df.filter("path = '$'").select("first_seen", "last_seen")
    assert rows(time_range_df) == [(at("2025-01-01"), at("2025-01-01 01:00"))]


def test_schema_drift_handles_deep_nesting(spark):
    files_df = table(
        spark,
        "lake_files",
        [make_lake_file(1, "neo", "[" * 11_000 + '{"k": 1, "k": "]"}' + "]" * 11_000)],
    )
    kind_counts_df = schema_drift(files_df).groupBy("kind").agg({"*": "count"})
    assert rows(kind_counts_df) == [("array", 11_000), ("object", 1), ("string", 1)]
