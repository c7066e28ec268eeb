from collections import Counter

import corpus_pipeline
from areapulse.sources.scratch import materialize
from tests.llm.corpora import documents, with_conflicting_columns
from tests.llm.test_language import random_sentence
from tests.support import to_multiset, collect_row_counts


def ids_after_each_stage(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or result_df.dtypes == docs.dtypes
        docs = result_df
        yield Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_drops_only_expected_documents(spark):
    sources = ["hot"] * 160 + ["a", "b"] * 40
    clean = [
        (doc_id, random_sentence("aa", doc_id, 60), "aa", source)
        for doc_id, source in enumerate(sources, start=100)
    ]
    clean += [
        (400, random_sentence("bb", 0, 3000), "bb", None),
        (None, random_sentence("bb", 1), None, "a"),
    ]
    rejected = [(1, None, "aa", "a"), (2, "", None, None), (3, "1234 !!", "bb", "b")]
    exact_duplicates = [(4, *clean[0][1:]), clean[1], (102, *clean[3][1:])]
    near_duplicates = [
        (500, clean[5][1] + " kato", "aa", "a"),
        (501, clean[6][1].upper(), "aa", "b"),
    ]
    docs = documents(spark, [*clean, *rejected, *exact_duplicates, *near_duplicates])

    def count_ids(*groups):
        return Counter(row[0] for group in groups for row in group)

    docs = with_conflicting_columns(
        docs, "row", "score", "position", "kept", "_id", "digest", "length"
    )
    identified, exact_deduped, near_deduped, mixed, packed = ids_after_each_stage(
        spark, docs
    )
    assert identified == count_ids(clean, exact_duplicates, near_duplicates)
    assert exact_deduped == count_ids(clean, near_duplicates)
    assert near_deduped == count_ids(clean)
    assert (
        count_ids(clean[-2:-1]) <= mixed <= near_deduped
        and 90 <= (mixed & count_ids(clean[:160])).total() <= 110
    )
    assert packed.keys() == mixed.keys() and packed[400] > 1


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    result_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, [(1, "text"), (2, "12"), (3, None)]), "unused"
    )
    assert collect_row_counts(result_df, "doc_id") == to_multiset((1,))


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
