import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import data_dir, values
from varloom.llm.queries import TOKENIZER_FILENAME
from varloom.llm.scratch import checkpoint_table
from varloom.llm.tables import read_corpus_table
from varloom.llm.tokens import resolve_tokenizer_path

JUNK, COPY, QUOTING, LEAKING = range(5001, 5005)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write the smallest sample corpus plus edge cases and one synthetic case per filter; return its path and texts."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        for name in ("documents", "labels")
    }
    texts = {row["doc_id"]: row["text"] for row in tables["documents"].to_pylist()}
    high_quality_texts = [
        texts[row["doc_id"]] for row in tables["labels"].to_pylist() if row["quality"]
    ]
    # Reversing the words of a high-quality text preserves its statistics but leaves no passage shared with another.
    unique_texts = [
        " ".join(text.split(" ")[::-1])
        for text in dict.fromkeys(high_quality_texts)
        if 1500 < len(text) < 3000
    ]
    synthetic_docs = {
        5000: unique_texts[0],
        JUNK: "### buy $$$ " * 80,
        COPY: unique_texts[0].replace(" ", "  ", 1),
        QUOTING: f"{unique_texts[1]}\t{unique_texts[0][:400]}",
        LEAKING: unique_texts[2],
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*synthetic_docs.items(), *EDGE_CASE_ROWS]
    ]
    tables["documents"] = pa.Table.from_pylist(
        tables["documents"].to_pylist() + rows, tables["documents"].schema
    )
    tables["benchmark"] = pa.table(
        {"item_id": [1], "text": [" ".join(unique_texts[2].split()[50:80])]}
    )
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir), unique_texts


def test_each_stage_processes_previous_stage_output(spark, corpus):
    corpus_dir, unique_texts = corpus
    docs_df = read_corpus_table(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS spans", "3 AS matches"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = checkpoint_table(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(dict(values(docs_df, "doc_id", "text")))
    assert [
        sorted(texts.keys() & {JUNK, COPY, QUOTING, LEAKING}) for texts in stage_outputs
    ] == [
        [COPY, QUOTING, LEAKING],
        [QUOTING, LEAKING],
        [QUOTING, LEAKING],
        [QUOTING],
    ]
    assert (stage_outputs[-1][5000], stage_outputs[-1][QUOTING]) == (
        unique_texts[0],
        unique_texts[1] + "\t",
    ) and len(stage_outputs[-1]) > 150
    assert docs_df.where("n_chars <> length(text)").isEmpty()

    ids_by_doc = {}
    for doc_id, _, piece in values(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4").tolist())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in stage_outputs[-1].items()}


def test_drops_contaminated_document_after_passage_deduplication(spark, tmp_path):
    # Document 1 shares ten words with a synthetic benchmark item, so deduplication removes them from documents 2 and 3.
    words = [f"word{i:02}" for i in range(33)]
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [" ".join(words), None]}),
        tmp_path / "benchmark.parquet",
    )
    passages = {1: words[17:27], 2: words, 3: words[17:27]}
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {' '.join(passage)} {generate_text(doc_id + 10, 30)}",
        )
        for doc_id, passage in passages.items()
    ]
    deduped_df = checkpoint_table(
        corpus_pipeline.cut_repeated_passages(
            spark, make_documents_df(spark, rows), str(tmp_path)
        )
    )
    remaining_text = dict(values(deduped_df, "doc_id", "text"))[2]
    assert " ".join(words[:17]) in remaining_text and not any(
        word in remaining_text for word in words[17:27]
    )
    assert values(
        corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, str(tmp_path)), "doc_id"
    ) == [1, 3]


def test_every_stage_accepts_empty_input(spark, corpus):
    empty_df = read_corpus_table(spark, corpus[0], "documents").limit(0)
    assert [
        stage(spark, empty_df, corpus[0]).count()
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ] == [0] * 5
