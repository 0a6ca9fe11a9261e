import random

import corpus_pipeline
from kasztel.llm.language_filters import with_language
from kasztel.llm.tables import stored

SYLLABLES = "the ing and ion ent her for tha nth int ere tio ter est ers ati hat ate all eth".split()


#: Syllables of another invented language, which has some in common with the first.
OTHER_SYLLABLES = "ska vu osz ły ojk zma pfu gwi dzy ükö the ing and ion ent".split()


def prose(seed: int, n: int, syllables: list[str] = SYLLABLES) -> str:
    """Words of one invented language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


def test_stages_keep_clean_documents_and_columns(spark, make_docs, odd_texts):
    passage = prose(8, 70)
    copy = prose(9, 100)
    texts = [*odd_texts, *(prose(k, 90) for k in range(100, 160)), copy, copy + " end", f"{prose(20, 50)} {passage}", f"{passage} {prose(21, 50)}"]
    docs = make_docs(texts, langs=["xx"] * len(texts)).select("doc_id", "text", "lang", "source", "n_chars")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, ""), "stage")
        kept[name] = docs
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.dtypes == before.dtypes
    n, ids = len(odd_texts), lambda name: {r.doc_id for r in kept[name].collect()}
    assert {0, 1, 2}.isdisjoint(ids("language identification")) and set(range(n, len(texts))) <= ids("language identification")
    assert set(range(n, n + 61)) <= ids("n-gram Jaccard join") and n + 61 not in ids("n-gram Jaccard join")
    assert ids("repeated passages") == ids("n-gram Jaccard join")
    assert not any(passage in r.text for r in kept["repeated passages"].collect())
    assert ids("best-fit packing") == ids("source mixing")


def test_texts_in_a_language_that_no_document_names_go(spark, make_docs):
    known, strange = [prose(k, 90) for k in range(60)], [prose(k, 90, OTHER_SYLLABLES) for k in range(20)]
    docs = make_docs(known + strange, langs=["xx"] * 40 + [None] * 40).select("doc_id", "text", "lang", "source", "n_chars")
    scores = [r.score for r in with_language(docs).where("doc_id >= 60").collect()]
    assert min(scores) > 0.1
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(k, "xx") for k in range(60)}


def test_runs_on_an_empty_table(spark, make_docs, tmp_path):
    make_docs(["a"]).limit(0).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_extra_columns_may_have_any_names(spark, make_docs):
    docs = make_docs([prose(k, 90) for k in range(20)], langs=["xx"] * 19 + [None]).selectExpr("*", "2 AS copies", "'n' AS node")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_sources):
        before, docs = docs, stored(stage(spark, docs, ""), "stage")
        assert docs.dtypes == before.dtypes
    assert {(r.lang, r.lang_pred, r.score, r.copies) for r in docs.collect()} == {("xx", "z", "x", 2)}


def test_carried_text_is_sent_to_the_workers_once(spark):
    docs = spark.createDataFrame([(1, "ten tekst jest po polsku", "pl"), (2, "this text is in English", "en")], "doc_id long, text string, lang string")
    found = with_language(docs, carried=["doc_id", "text"])
    sent = found._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 2
    assert {(r.doc_id, r.text, r.lang_pred) for r in found.collect()} == {tuple(r) for r in docs.collect()}
