"""A large JSON document is read in parallel, with the same result regardless of formatting and split boundaries."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.plans.lake.backfill import import_neo_dumps, import_news_dumps
from skyledger.plans.lake.documents import parse_documents
from skyledger.plans.lake.outlines import outline_pieces
from skyledger.plans.neo.star import asteroid_facts
from skyledger.plans.news.star import news_facts
from skyledger.sources.json_dumps import read_dump_chunks
from skyledger.sources.listing import list_files
from tests.builders import asteroid, make_orbit, orbit_class, make_story
from tests.comparison import rows

EDGE_CASE_STRINGS = ["],\n  {", '"}, {"', "\\", '\\"{', "é{🚀"]
ELEMENTS = [
    7,
    *(
        {"number": n, "nested": [{"text": EDGE_CASE_STRINGS[n % 5]}]}
        for n in range(200)
    ),
    [{}],
    "{",
    {},
    None,
]
ARRAYS_BY_KEY = {
    "": ELEMENTS[:50],
    'a "{key}" \\': ELEMENTS,
    "none": [],
    "zweiß": ELEMENTS[150:],
}
LAYOUTS = {
    "two": (2, "\n"),
    "windows": (2, "\r\n"),
    "four": (4, "\n"),
    "compact [1] 100% é+": (None, "\n"),
}


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def read_splits(spark, input_dir, dataset, block_bytes):
    return read_dump_chunks(
        list_files(spark, [str(input_dir)]), block_bytes
    ).withColumn("dataset", F.lit(dataset))


def collect_splits_by_file(spark, input_dir, dataset, document):
    for file_name, (indent, newline) in LAYOUTS.items():
        (input_dir / file_name).write_text(
            json.dumps(document, indent=indent, ensure_ascii=False), newline=newline
        )
    splits_by_file = defaultdict(list)
    outlines_df = outline_pieces(
        read_splits(spark, input_dir, dataset, block_bytes=300)
    )
    for file_name, _, section, text in rows(
        outlines_df.selectExpr("file_name", "first_pos", "inline(sections)")
    ):
        splits_by_file[file_name].append(
            json.loads(text) if dataset == "neo" else {section: json.loads(text)}
        )
    assert len(splits_by_file) == len(LAYOUTS) and all(
        len(splits) > 20 for splits in splits_by_file.values()
    )
    return splits_by_file.values()


def test_array_splits_preserve_all_elements_in_order(spark, tmp_path):
    for splits in collect_splits_by_file(spark, tmp_path, "neo", ELEMENTS):
        assert sum(splits, []) == ELEMENTS


def test_object_splits_preserve_all_items_and_their_categories(spark, tmp_path):
    def flatten_items(document):
        return [
            (category, item) for category, items in document.items() for item in items
        ]

    for splits in collect_splits_by_file(spark, tmp_path, "news", ARRAYS_BY_KEY):
        assert sum(map(flatten_items, splits), []) == flatten_items(ARRAYS_BY_KEY)


@pytest.mark.parametrize(
    ("dataset", "layout"), [("neo", "%s"), ("news", '{"o": {"a": {}}, "k": %s}')]
)
def test_file_parses_if_and_only_if_well_formed(spark, tmp_path, dataset, layout):
    valid_arrays = ["[]", "[ {} ]", '[{"a": "["} , {}]']
    # These arrays, and the trailing content appended below, are intentionally malformed.
    malformed_arrays = [
        "[{} {}]",
        "[,{}]",
        "[{},,{}]",
        "[{},{},]",
        "[{},{}",
        "[{}],[{}]",
        '[{"a},{}]',
    ]
    documents = [layout % text for text in valid_arrays + malformed_arrays] + [
        layout % "[{}]" + suffix for suffix in ("{", ",", "x", "[{}]")
    ]
    for i, text in enumerate(documents):
        (tmp_path / f"{i:02}.json").write_text(text)
    parsed_df = parse_documents(
        read_splits(spark, tmp_path, dataset, block_bytes=1), dataset
    )
    error_counts = rows(parsed_df.groupBy("file_name").agg({"reason": "count"}))
    assert [count == 0 for _, count in error_counts] == [
        i < len(valid_arrays) for i in range(len(documents))
    ]


def test_truncated_dump_is_quarantined_without_affecting_other_files(spark, tmp_path):
    def make_dump(names):
        orbits = {name: make_orbit(orbit_class=orbit_class(name)) for name in names}
        return json.dumps(
            [
                asteroid(n, absolute_magnitude_h=None, orbital_data=orbits[n])
                for n in names
            ],
            indent=2,
        )

    (tmp_path / "sound.json").write_text(make_dump("abc"))
    # Intentionally truncate this dump partway through its last record.
    (tmp_path / "cut.json").write_text(make_dump("wxyz")[:-100])
    (tmp_path / "empty.json").touch()
    star = import_neo_dumps(
        spark, f"{tmp_path}/*.json", str(tmp_path / "stars"), block_bytes=500
    )
    facts_df = (
        asteroid_facts(star)
        .select("asteroid_name", "type_name", "magnitude")
        .distinct()
    )
    assert rows(facts_df) == [("a", "c", 0), ("b", "c", 0), ("c", "c", 0)]
    quarantined_rows = rows(star.quarantine.read().select("reason", "payload"))
    assert quarantined_rows == [
        ("empty", f"file:{tmp_path}/empty.json"),
        ("malformed", f"file:{tmp_path}/cut.json"),
    ]


def test_news_dump_import_keeps_last_url_in_file_order(spark, tmp_path, scorer):
    document = {
        "reports": [make_story(url="first"), make_story("Undated", published_at=None)],
        "blogs": [make_story(url="last")],
    }
    (tmp_path / "news.json").write_text(json.dumps(document))
    star = import_news_dumps(
        spark,
        str(tmp_path / "news.json"),
        scorer,
        str(tmp_path / "stars"),
        block_bytes=50,
    )
    facts_df = news_facts(star).select("category_name", "url", "score")
    assert rows(facts_df) == [("blogs", "last", 0.7), ("reports", "last", 0.7)]
    assert rows(star.quarantine.read().select("reason")) == [("missing",)]


def test_splitting_dump_requires_single_shuffle(spark, tmp_path, no_broadcast):
    (tmp_path / "list.json").write_text(json.dumps(ELEMENTS))
    plan = (
        read_splits(spark, tmp_path, "neo", block_bytes=300)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1
