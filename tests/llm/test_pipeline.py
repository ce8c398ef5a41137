"""Stages of the text pipeline on small invented documents."""

import corpus_pipeline

TEXTS = {
    "river": "The river rises in the hills above the town.\nIt turns north near the old mill.\nBoats carry grain along it in summer.",
    "bread": "Bakers mix flour with water and a little salt.\nThe dough rests for an hour under a cloth.\nThen it goes into a very hot oven.",
    "stars": "On clear nights the stars seem close enough to touch.\nSailors once found their way home by them.\nToday few people know their names.",
    "chess": "Two players move their pieces in turn on a board.\nThe game ends when a king cannot escape.\nA draw is common among masters.",
}


def test_documents_with_missing_and_repeated_ids(spark, tmp_path):
    leak = "Which metal is liquid at room temperature and was once used in thermometers?"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = {"river": None, "bread": 7, "stars": 7, "chess": None}
    rows = [(ids[name], text, "en", "made up", len(text)) for name, text in TEXTS.items()]
    # A copy and a leak share their id with a document that has to stay.
    copy = (7, TEXTS["river"], "en", "made up", len(TEXTS["river"]))
    quiz = (7, leak, "en", "made up", len(leak))
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame(rows, columns)
    more = spark.createDataFrame([*rows, copy, quiz], columns)
    expected = sorted(TEXTS.values())
    labelled = docs.union(spark.createDataFrame([(i, text, "en", "made up", 0) for i, text in enumerate(TEXTS.values())], columns))
    named = corpus_pipeline.identify_language(spark, labelled, str(tmp_path))
    assert sorted(row.text for row in named.collect()) == sorted(expected * 2)
    for stage, given in ((corpus_pipeline.remove_repeated_lines, more), (corpus_pipeline.remove_near_duplicates, more), (corpus_pipeline.remove_benchmark_leaks, more)):
        left = stage(spark, given, str(tmp_path))
        assert left.columns == docs.columns
        texts = sorted(row.text for row in left.collect())
        assert texts == sorted(expected + ([leak] if stage is not corpus_pipeline.remove_benchmark_leaks else [TEXTS["river"]]))
