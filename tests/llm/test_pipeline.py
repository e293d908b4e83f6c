import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from liveboard.llm.encoding import resolve_vocabulary_path
from liveboard.llm.queries import TOKENIZER
from liveboard.sources.scratch import materialize
from tests.llm.corpus import random_words, with_clashing_columns


def write_corpus(folder, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": (docs, [("doc_id", pa.int64()), ("text", pa.string())]),
        "labels": (labels, [("doc_id", pa.int64()), ("quality", pa.int32())]),
        "benchmark": (
            benchmark_items,
            [("item_id", pa.int64()), ("text", pa.string())],
        ),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)

    def random_text(num_words: int = 120) -> str:
        return " ".join(random_words(rng, num_words))

    texts = {doc_id: random_text() for doc_id in range(20)} | {
        doc_id: f"x{doc_id} " * 99 for doc_id in range(20, 40)
    }
    labels = [(doc_id, int(doc_id < 20)) for doc_id in texts]
    passage = random_text(51)
    benchmark_text = random_text(30)
    prefix = random_text()
    suffix = random_text()
    texts |= {
        40: None,
        41: "",
        42: texts[0],
        43: f"{texts[1]} more",
        44: f"{random_text()} {benchmark_text}",
    }
    texts |= {
        45: f"{random_text(20_000)} {passage}",
        46: f"{prefix} {passage} {suffix}",
    }
    rows = [*texts.items(), (2, texts[2]), (None, random_text())]
    folder = write_corpus(tmp_path, rows, labels, [(0, benchmark_text)])

    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    *filter_stages, pack_stage = (stage for _, stage in corpus_pipeline.STAGES)
    remaining_ids = [doc_id for doc_id, _ in rows]
    for stage, dropped_ids in zip(
        filter_stages, [range(20, 42), [42, 43, 2, None], [], [44]], strict=True
    ):
        filtered_docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_docs.dtypes == docs.dtypes
        assert sorted(
            (row.doc_id for row in filtered_docs.collect()), key=str
        ) == sorted(remaining_ids, key=str)
        docs = filtered_docs
    assert docs.filter("n_chars != length(text)").count() == 0

    texts[46] = f"{prefix} {suffix}"
    pieces = sorted(pack_stage(spark, docs, folder).collect())
    decode = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER))).decode
    for doc_id in remaining_ids:
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert decode(ids[:-1].tolist()) == texts[doc_id]


def test_empty_tables_return_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
