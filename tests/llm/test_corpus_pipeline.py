"""Tests that each pipeline stage removes exactly the cases it targets. All texts are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.corpus import read_corpus
from martwright.llm.storage import store
from martwright.sources.frames import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    make_corpus,
    make_edge_case_rows,
    generate_words,
)
from tests.support import rows


def write_source(spark, directory, documents, labels, benchmark_items):
    docs_df = make_corpus(spark, documents).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{directory}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    benchmark_df = create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_removes_only_targeted_cases(spark, target):
    rng = random.Random(0)

    def make_line(num_words=40):
        return " ".join(generate_words(rng, num_words, 10**5))

    clean_docs = [(i, f"{make_line()}\n{make_line()}") for i in range(40)]
    benchmark_item = make_line(25)
    essay = make_line(300)
    toxic_docs = [(100 + i, f"{make_line()} stupid worthless idiot") for i in range(8)]
    duplicates = [(200, clean_docs[0][1]), (201, f"{clean_docs[1][1]}\nits own line")]
    unique_line = make_line()
    duplicates.append((202, f"{clean_docs[3][1]}\n{unique_line}"))
    wrapped_essay = " ".join(
        word + "\n" * (i % 30 == 29) for i, word in enumerate(essay.split())
    )
    near_duplicates = [(300, essay), (301, wrapped_essay)]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, LONG_TEXT),
        (None, "no id"),
        clean_docs[2],
    ]
    documents = [
        *clean_docs,
        *toxic_docs,
        *duplicates,
        *near_duplicates,
        (400, f"{make_line()} {benchmark_item} {make_line()}"),
        *edge_cases,
    ]
    labels = [*((i, 0) for i in range(20)), *((100 + i, 1) for i in range(5))]
    write_source(
        spark, target, documents, labels, [(1, benchmark_item), (2, make_line(25))]
    )

    docs_df, removed_ids = read_corpus(spark, target), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs_df, target)).frame
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = {
            i for i, in set(rows(docs_df, "doc_id")) - set(rows(filtered_df, "doc_id"))
        }
        docs_df = filtered_df
    assert removed_ids == {
        "toxicity": {None, *range(100, 108)},
        "line_dedup": set(),
        "near_dedup": {201, 301, 500, 501},
        "decontamination": {400},
    }
    shortened_df = docs_df.filter("doc_id IN (200, 202)")
    assert rows(shortened_df, "text", "n_chars") == [
        ("", 0),
        (unique_line, len(unique_line)),
    ]
    assert rows(docs_df.filter("doc_id < 100"), "doc_id", "text") == clean_docs
    packed_df = corpus_pipeline.pack(spark, docs_df, target)
    assert rows(packed_df.filter("start = 0"), "doc_id") == rows(
        docs_df.filter("text != ''"), "doc_id"
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_keeps_clean_lines_once_and_drops_near_duplicates_entirely(spark, target):
    rng = random.Random(2)

    def make_lines(count):
        return "\n".join(" ".join(generate_words(rng, 40, 10**5)) for _ in range(count))

    benchmark_item = make_lines(1)
    shared_text = make_lines(5)
    article = make_lines(40)
    book = make_lines(400)
    texts = [
        f"{shared_text}\n{benchmark_item}",
        shared_text,
        article,
        f"{article}\nposted by guest",
    ]
    write_source(
        spark,
        target,
        enumerate([*texts, f"{book}\n{benchmark_item}", book]),
        [],
        [(1, benchmark_item)],
    )
    retained_df = make_corpus(spark, [(1, shared_text), (2, article), (5, book)])
    expected_df = corpus_pipeline.pack(spark, retained_df, target)
    assert rows(corpus_pipeline.run(spark, target)) == rows(expected_df)


def test_line_dedup_applies_to_contaminated_documents_without_hiding_contamination(
    spark, target
):
    rng = random.Random(3)
    benchmark_item, footer, first, second, third = (
        " ".join(generate_words(rng, 40, 10**5)) for _ in range(5)
    )
    texts = [
        f"{first}\n{footer}\n{benchmark_item}\n{first}",
        f"{second}\n{footer}",
        f"{third}\n{benchmark_item}",
    ]
    write_source(spark, target, enumerate(texts), [], [(1, benchmark_item)])
    deduplicated = store(
        corpus_pipeline.drop_repeated_lines(spark, read_corpus(spark, target), target)
    )
    assert rows(deduplicated.frame, "doc_id", "text", "n_chars") == [
        (i, text, len(text))
        for i, text in enumerate([f"{first}\n{benchmark_item}", texts[1], ""])
    ]
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, deduplicated.frame, target
    )
    assert rows(decontaminated_df, "doc_id", "text") == [(1, texts[1]), (2, "")]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated]
)
def test_row_level_filter_stages_avoid_shuffle(spark, target, capsys, stage):
    toxic_text = "you are such a stupid worthless idiot"
    documents = [*((i, toxic_text) for i in range(5)), *make_edge_case_rows()]
    labels = [(i, int(text == toxic_text)) for i, text in documents]
    write_source(spark, target, documents, labels, [(1, toxic_text)])
    docs_df = read_corpus(spark, target)
    filtered_df = stage(spark, docs_df, target)
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(filtered_df) == rows(docs_df.filter("doc_id NOT BETWEEN 0 AND 4"))


@pytest.mark.usefixtures("tokenizer_dir")
def test_cli_writes_buckets_reports_stage_counts_and_refuses_to_overwrite(
    spark, target, capsys
):
    rng = random.Random(1)
    first, second, benchmark_item = (
        " ".join(generate_words(rng, 40, 10**5)) for _ in range(3)
    )
    documents = [(1, first), (2, second), (3, benchmark_item)]
    write_source(
        spark, target, documents, [(1, 0), (2, 0), (3, 0)], [(1, benchmark_item)]
    )
    argv = ["--source", target, "--target", f"{target}/sequences"]
    corpus_pipeline.main(argv)
    output_df = spark.read.parquet(f"{target}/sequences")
    assert list(json.loads(capsys.readouterr().out).values()) == [
        3,
        3,
        3,
        2,
        output_df.count(),
    ]
    assert rows(output_df.filter("start = 0"), "doc_id") == [(1,), (2,)]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_corpus(spark, target):
    write_source(spark, target, [], [], [])
    packed_df = corpus_pipeline.run(spark, target)
    assert "sequence_id" in packed_df.columns and packed_df.count() == 0
