"""The corpus pipeline from documents to token ids, on documents made up for this test."""

import pathlib
import random

import corpus_pipeline
from airlake.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, taken int, epoch int"


def _run(spark, folder, texts):
    # A single source meets its target with every document taken once.
    rows = [(i, t, None, "a", 0, 7, 7, 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_good_documents_come_through_once(spark, tmp_path):
    rng = random.Random(2)
    good = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(120)) for _ in range(12)]
    found = _run(spark, str(tmp_path / "in"), [*good, good[0], good[1] + " more", None, "", "too short", "again " * 500])
    assert {r.doc_id for r in found} == set(range(12))
    assert all(r.exact and r.n_tokens * 4 == len(r.ids) for r in found)


def test_no_documents(spark, tmp_path):
    assert _run(spark, str(tmp_path / "in"), []) == []


def test_ids_are_written_before_they_are_decoded(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "web", "two words")], "doc_id long, lang string, source string, text string")
    done = corpus_pipeline.encode_texts(spark, docs, "")
    capsys.readouterr()
    done.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert done.first()["exact"]


def test_only_the_stages_results_stay_on_disk(spark, tmp_path):
    base = pathlib.Path(shared_dir(spark).removeprefix("file:")) / "airlake"
    earlier = set(base.glob("*"))
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(120)) for _ in range(4)]
    assert len(_run(spark, str(tmp_path / "in"), texts)) == 4
    assert {f.name.rsplit("-", 1)[0] for f in set(base.glob("*")) - earlier} == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
