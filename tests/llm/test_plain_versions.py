"""End-to-end query tests on the sample tables against Python references that share no code with the operators."""

import hashlib
import math
import statistics
import struct
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import queries
from tests.llm.test_mixing import reference_inverse_cdf


@pytest.fixture(scope="module")
def stored(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


def test_source_mixture_copy_counts_match_reference(spark, sample_dir, stored):
    source_bytes = Counter()
    for row in stored:
        source_bytes[row["source"]] += len(row["text"].encode())
    expected = Counter()
    for row in stored:
        share = math.sqrt(source_bytes[row["source"]]) / sum(
            map(math.sqrt, source_bytes.values())
        )
        row_hash = xxh64_intdigest(
            row["text"].encode(), xxh64_intdigest(struct.pack("<q", row["doc_id"]), 42)
        )
        sampling_hash = xxh64_intdigest(
            struct.pack("<Q", row_hash), xxh64_intdigest(struct.pack("<i", 42), 42)
        )
        expected[row["doc_id"]] = reference_inverse_cdf(
            share * source_bytes.total() / source_bytes[row["source"]],
            (sampling_hash >> 11) / 2**53,
        )
    assert (
        Counter(
            row.doc_id for row in queries.source_mixture(spark, sample_dir).collect()
        )
        == expected
    )


def test_quality_distances_and_kept_flags_match_reference(spark, sample_dir, stored):
    def classify_character(character):
        category = unicodedata.category(character)
        if character in " \t\n\v\f\r":
            return "space"
        if category in ("Ll", "Lu"):
            return category
        class_by_category = {
            "L": "letter",
            "M": "letter",
            "N": "digit",
            "P": "punctuation",
        }
        return (
            "symbol"
            if character in "#*%&@/\\_{}"
            else class_by_category.get(category[0], "symbol")
        )

    def compute_frequencies(items):
        return {item: count / len(items) for item, count in Counter(items).items()}

    def compute_js_distances(histograms):
        bins = set().union(*histograms.values())
        medians = {
            key: statistics.median(
                round(hist.get(key, 0) * 1e4) for hist in histograms.values()
            )
            for key in bins
        }
        for doc_id, hist in histograms.items():
            pairs = [
                (hist.get(key, 0), medians[key] / sum(medians.values())) for key in bins
            ]
            terms = (
                prob * math.log2(2 * prob / sum(pair))
                for pair in pairs
                for prob in pair
                if prob
            )
            yield doc_id, math.sqrt(sum(terms) / 2)

    actual = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    for lang in {row["lang"] for row in stored}:
        texts = {row["doc_id"]: row["text"] for row in stored if row["lang"] == lang}
        words = {doc_id: text.encode().split() for doc_id, text in texts.items()}
        word_counts = Counter(
            word for doc_words in words.values() for word in doc_words
        )
        common_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
            :16
        ]
        eligible_ids = [doc_id for doc_id in texts if not actual[doc_id].base_failed]
        binned = {
            key: [word if word in common_words else "" for word in words[key]]
            for key in eligible_ids
        }
        char_distances = dict(
            compute_js_distances(
                {
                    key: compute_frequencies([*map(classify_character, texts[key])])
                    for key in eligible_ids
                }
            )
        )
        word_distances = dict(
            compute_js_distances(
                {
                    key: compute_frequencies(doc_words)
                    for key, doc_words in binned.items()
                    if len(doc_words) >= 150
                }
            )
        )
        for doc_id, doc_words in words.items():
            row, expected = actual[doc_id], (
                char_distances.get(doc_id),
                word_distances.get(doc_id),
            )
            assert (row.character_distance, row.word_distance) == pytest.approx(
                expected
            )
            assert row.kept == (
                not row.base_failed
                and expected[0] ** 2 <= 0.2**2 + 0.4 * 7 / row.word_chars
                and (expected[1] or 0) ** 2 <= 0.25**2 + 0.4 * 17 / len(doc_words)
            )


def test_duplicate_pages_become_revisit_records_of_first_occurrence(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    # Add synthetic duplicates, either complete or truncated to lengths around the deduplication threshold.
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id",
        "url",
        "IF(page_id % 2 = 0, html, left(html, int(97 + page_id % 7)))",
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page in (
        pq.read_table(f"{tmp_path}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        response_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == expected


def test_duplicate_lines_are_kept_only_in_first_document(spark, sample_dir, stored):
    first_id_by_key, expected = {}, []
    for doc_id, text in sorted((row["doc_id"], row["text"]) for row in stored):
        lines = text.encode().split(b"\n")
        keys = (line.strip().lower().decode() for line in lines)
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                hashlib.sha256(b"\n".join(kept_lines)).hexdigest(),
            )
        )
    assert sorted(queries.deduplicated_lines(spark, sample_dir).collect()) == expected


def test_conversations_are_rendered_in_turn_order(spark, sample_dir):
    templates = {
        "system": "[SYS]{}[/SYS]",
        "user": "[INST]{}[/INST]",
        "assistant": "[REPLY]{}</s>",
    }
    turns_by_conv = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    for row in queries.chat_transcripts(spark, sample_dir).collect():
        turns = turns_by_conv.pop(row.conv_id)
        assert row.formatted == "<s>" + "".join(
            templates[role].format(text) for role, text in turns
        )
        loss_texts = [row.formatted[start:stop] for start, stop in row.loss_spans]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert not turns_by_conv
