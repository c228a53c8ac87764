"""End-to-end pipeline tests on sample documents with injected duplicates, a shared passage and edge-case rows."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, library_ids, read_table_rows
from tests.support import get_data_folder


def write_test_corpus(folder: Path, documents: pa.Table) -> str:
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array(["extra"] * len(documents), pa.string())
        )
    pq.write_table(documents, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{get_data_folder('sf0.01')}/labels.parquet"),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, sample_data, tmp_path_factory):
    """Return the input rows and each stage's output. Injected rows use ids from 5000 and texts from another dataset."""
    source_folder = get_data_folder("sf0.1")
    high_quality_ids = {
        key
        for key, quality in read_table_rows(
            source_folder, "labels", "doc_id", "quality"
        )
        if quality and key > 5_000
    }
    texts = [
        text
        for key, text in read_table_rows(source_folder, "documents", "doc_id", "text")
        if key in high_quality_ids and len(text) > 4_000
    ]
    passage = " ".join(texts[9].split()[100:160])
    injected_texts = [
        texts[0],
        texts[0],
        f"{texts[0]} One more.",
        f"{texts[1]} {passage}",
        f"{passage} {texts[2]}",
        None,
        "",
    ]
    rows = [
        {"doc_id": key, "text": text, "source": "src1"}
        for key, text in enumerate(injected_texts, 5_000)
    ]
    rows += [{"text": texts[3]}, rows[0]]
    documents = pq.read_table(f"{sample_data}/documents.parquet")
    folder = tmp_path_factory.mktemp("pipeline")
    input_folder = write_test_corpus(
        folder,
        pa.concat_tables([documents, pa.Table.from_pylist(rows, documents.schema)]),
    )
    corpus_pipeline.run(spark, input_folder, f"{folder}/out")
    paths = [folder / "documents.parquet", *sorted((folder / "out").iterdir())]
    return [pq.read_table(path).to_pylist() for path in paths]


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    assert len(stages) == 6 and all(
        list(rows[0]) == list(stages[0][0]) for rows in stages[:5]
    )
    assert {row[name] for row in stages[4] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_filter_drops_low_quality_and_keeps_high_quality_documents(stages, sample_data):
    labels = read_table_rows(sample_data, "labels", "doc_id", "quality")
    retained_ids = count_doc_ids(stages[1])
    assert not any(
        key in retained_ids for key, quality in labels if not quality
    ) and not {5_005, 5_006} & set(retained_ids)
    assert sum(key in retained_ids for key, quality in labels if quality) > 0.93 * sum(
        quality for _, quality in labels
    )


def test_deduplication_keeps_one_document_per_group(stages):
    assert [
        count_doc_ids(stages[2])[key]
        for key in (5_000, 5_001, 5_002, 5_003, 5_004, None)
    ] == [1, 0, 0, 1, 1, 1]
    assert (
        len({row["text"] for row in stages[2]}) == len(stages[2]) > 0.8 * len(stages[1])
    )


def test_removes_shared_passage_and_updates_lengths(stages):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stages[2:4]
    )
    assert before[5_004][:200] in before[5_003] and not any(
        before[5_004][:200] in text for text in after.values()
    )
    assert len(after[5_003]) > 3_000 and sum(
        after.get(key) == text for key, text in before.items()
    ) > 0.5 * len(before)
    assert all(row["n_chars"] == len(row["text"]) for row in stages[3])


def test_mixing_increases_word_count_by_50_percent(stages):
    before, after = (
        sum(len(row["text"].split()) for row in rows) for rows in stages[3:5]
    )
    assert after == pytest.approx(1.5 * before, rel=0.03) and set(
        count_doc_ids(stages[4]).values()
    ) == {1, 2}


def test_every_copy_is_packed(stages):
    expected, packed = Counter(), Counter()
    for row in stages[4]:
        expected[row["doc_id"]] += len(library_ids(row["text"], 1))
    for piece in stages[5]:
        packed[piece["doc_id"]] += piece["length"]
    assert packed == expected


def test_empty_input(spark, sample_data, tmp_path):
    assert corpus_pipeline.run(
        spark,
        write_test_corpus(
            tmp_path, pq.read_table(f"{sample_data}/documents.parquet")[:0]
        ),
    ).isEmpty()
