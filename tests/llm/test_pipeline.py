import pytest

import corpus_pipeline
from rankweave.llm import queries
from rankweave.llm.corpus import (
    DOC_KEY,
    bloom_filter_join,
    select_keyed_texts,
    split_by_bloom_filter,
)
from rankweave.llm.jaccard_join import JaccardJoin
from rankweave.llm.substring_dedup import PassageDedup
from rankweave.llm.suffix_dedup import remove_repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    random_text,
)
from tests.test_recovery import losing_shuffle_output


def run_stages(spark, docs, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    clean = [(n, random_text(n, 200), "en", f"src{n % 6}") for n in range(40)]
    low_quality = [(50, random_text(50, 200).replace(" ", "### ")), (51, "too short")]
    duplicates = [
        (60, random_text(1, 200).replace("\n", "  ")),
        (70, replace_random_words(random_text(2, 200), 0, 2)),
    ]
    docs = corpus(spark, clean + low_quality + duplicates + make_edge_case_rows())
    results = run_stages(spark, docs, tmp_path)
    ids_by_stage = {
        name: sorted(collect_rows(df.select("doc_id")), key=str)
        for name, df in results.items()
    }

    unique_ids = [*range(40), -(2**63), 9005, 9007, 2**63 - 2]
    extra_ids_by_stage = {
        "quality_rules": [60, 70, 9007, None],
        "exact_dedup": [70],
        "jaccard_join": [],
    }
    for name, extra_ids in extra_ids_by_stage.items():
        assert_same_rows(ids_by_stage[name], zip(unique_ids + extra_ids))
    assert set() < set(ids_by_stage["mixing"]) <= set(ids_by_stage["jaccard_join"])
    assert sorted(set(ids_by_stage["packing"]), key=str) == ids_by_stage["mixing"]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].columns == docs.columns
        assert set(collect_rows(results[name])) <= set(collect_rows(docs))


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark = spark.newSession()
    original_conf = spark.conf.getAll
    for query in (
        corpus_pipeline.run,
        queries.predict_languages,
        queries.remove_repeated_bytes,
    ):
        assert collect_rows(query(spark, str(tmp_path))) == []
    assert spark.conf.getAll == original_conf


def test_bloom_filter_prunes_most_unmatched_rows_and_preserves_join_results(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = select_keyed_texts(corpus(spark, [(n, str(n)) for n in range(5000)]))
    lookup = texts.filter("doc_id % 10 = 0").select(
        *DOC_KEY, texts.text.alias("listed")
    )
    candidates, unmatched = split_by_bloom_filter(texts, lookup, DOC_KEY)
    assert 500 <= candidates.count() == 5000 - unmatched.count() < 750
    for how in ("inner", "left", "anti"):
        expected = collect_rows(texts.join(lookup, DOC_KEY, how))
        assert_same_rows(bloom_filter_join(texts, lookup, DOC_KEY, how), expected)


@pytest.mark.parametrize(
    "operator, every_stages",
    [
        (remove_repeats, 3),
        (remove_repeats, 4),
        (JaccardJoin().groups, 7),
        (PassageDedup(words_per_bag=2000).remove_passages, 7),
    ],
)
def test_operators_recover_from_lost_shuffle_output(
    spark, small_dir, operator, every_stages
):
    docs = queries.read_corpus(spark, small_dir).repartition(5, "source")
    expected = collect_rows(operator(docs))
    with losing_shuffle_output(spark, every_stages):
        actual = collect_rows(operator(docs))
    assert sorted(actual, key=lambda row: row[0]) == sorted(
        expected, key=lambda row: row[0]
    )


def test_exact_dedup_recovers_from_lost_shuffle_output(spark, small_dir):
    expected = collect_rows(queries.find_exact_copies(spark, small_dir))
    with losing_shuffle_output(spark, every_stages=5):
        assert_same_rows(queries.find_exact_copies(spark, small_dir), expected)
