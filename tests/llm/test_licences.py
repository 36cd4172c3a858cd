"""Phrases and copied notices, whole, changed and cut."""

from kerbside.llm import licences
from kerbside.llm.licence_texts import NOTICES


def report(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, label string")
    return {row.doc_id: row for row in licences.licence_report(docs).collect()}


def test_phrases_are_found_as_consecutive_words(spark):
    texts = [
        "CC-BY. All Rights\nReserved; cc by cc by", "general public licenses", None, "", "ccby all rights  reserved",
        "plain words only", "x " * 50_000 + "General Public License",
    ]
    found = report(spark, texts)
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word) == (9, 4, 0, 7)
    assert (found[0].base_labels, found[0].labels, found[0].score) == ("cc-by,reserved", "cc-by,reserved", 1.0)
    for i in (1, 2, 3, 5):
        assert (found[i].n_base, found[i].first_word, found[i].labels, found[i].score) == (0, None, "", 0.0)
    assert (found[2].n_words, found[3].n_words) == (0, 0)
    assert (found[4].first_word, found[4].base_labels) == (1, "reserved")
    assert (found[6].first_word, found[6].base_labels) == (50_000, "gpl")


def test_notices_are_found_with_a_changed_and_an_added_word(spark):
    for label, notices in NOTICES.items():
        notice = max(notices, key=len)
        words = notice.split()
        if len(words) < 25:
            continue
        changed = words[:12] + ["indeed"] + words[12:]
        texts = ["Before it. " + notice + " after", "some code\n" + " ".join(changed), " ".join(reversed(words))]
        found = report(spark, texts)
        assert label in found[0].labels.split(",") and label in found[1].labels.split(",")
        assert label not in found[2].labels.split(",")


def test_notices_are_found_with_several_replaced_words(spark):
    """Each replaced word costs itself and at most the few words that are left without a matching run."""
    long = [(label, n.split()) for label, notices in NOTICES.items() for n in notices if len(n.split()) >= 40]
    assert long
    texts = [" ".join("changed" if i % 10 == 9 else word for i, word in enumerate(words)) for _, words in long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = licences.notice_spans(docs).collect()
    for i, (label, _) in enumerate(long):
        assert any(row.doc_id == i and row.label == label and 0.8 < row.score < 0.95 for row in spans)


def test_empty_table(spark):
    assert report(spark, []) == {}
