"""The corpus pipeline on small invented documents with odd rows and clashing column names."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

import corpus_pipeline
from dimflow.llm import bpe

CLASHING = ["score", "n_lines", "size", "target", "evidence", "copies"]


def write(spark, folder: Path) -> dict[int | None, str | None]:
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randrange(2, 8))) for _ in range(800)]
    texts: dict[int | None, str | None] = {k: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(5)) for k in range(300)}
    for k in range(0, 300, 5):  # invented insults
        texts[k] = f"badword {texts[k]} uglyword you {rng.choice(words)} badword"
    texts[301] = texts[1]
    texts[302] = f"own words first\n{texts[2]}\nand own words last"
    texts |= {303: None, 304: "", None: texts[3] + " more"}
    docs = [(k, text, "xx", f"s{(k or 0) % 3}" if k != 7 else None, len(text or ""), *[f"{c}{k}" for c in CLASHING]) for k, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, "
                          + ", ".join(f"{c} string" for c in CLASHING)).write.parquet(str(folder / "documents.parquet"))
    labels = [(k, 1, int(k % 5 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return texts


def test_stages_do_their_work_and_keep_other_columns(spark, tmp_path):
    texts = write(spark, tmp_path)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)
        assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
        kept.append({r["doc_id"]: r["text"] for r in rows})
    toxic, lines, near, mixed = kept
    assert not any(k is not None and k < 300 and k % 5 == 0 for k in toxic) and len(toxic) > 240
    assert 301 not in lines and lines[302] == "own words first\nand own words last" and lines[1] == texts[1]
    assert near.keys() <= lines.keys() and len(near) > len(lines) - 5
    assert mixed.keys() <= near.keys() and len(mixed) > len(near) / 2

    last = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    token = {rank: piece for piece, rank in bpe.read_ranks().items()}
    assert len(last) == docs.count()
    assert all(b"".join(token[t] for t in np.frombuffer(r["tokens"], "<u4").tolist()) == (mixed[r["doc_id"]] or "").encode() for r in last)


def test_empty_table_passes_through(spark, tmp_path):
    write(spark, tmp_path)
    for name in ("documents", "labels"):
        (tmp_path / "none").mkdir(exist_ok=True)
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
