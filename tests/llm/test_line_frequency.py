import re
from collections import Counter

from starload.llm.line_frequency import drop_frequent_lines, with_text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_plain_python(odd_docs):
    got = with_text_counts(odd_docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == odd_docs.count()
    for row in got:
        assert tuple(row)[1:] == counts(row.text), row.text


def test_lines_of_many_texts_go_and_depleted_documents_are_marked(spark, scratch):
    rows = [(i, f"Home 12 | Login\nA text of its own, number {'x' * i}, long enough to stay.", "a") for i in range(4)]
    rows += [(10, "HOME 7  | login\nshort", "a"), (11, "Home 1 | Login", "b"), (12, None, "a"), (13, "", None)]
    rows += [(20 + i, "A copied text", "c") for i in range(9)]  # copies are one text
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in drop_frequent_lines(docs, scratch, max_documents=4).collect()}
    assert len(got) == len(rows)
    assert got[2].clean_text == "A text of its own, number xx, long enough to stay." and not got[2].depleted
    assert got[10].clean_text == "short" and got[10].depleted
    assert got[11].clean_text == "Home 1 | Login" and not got[11].depleted
    assert got[12].clean_text is None and got[13].clean_text == "" and not got[12].depleted
    assert not got[20].depleted


def test_odd_and_empty_tables(odd_docs, scratch):
    assert drop_frequent_lines(odd_docs, scratch).count() == odd_docs.count()
    assert drop_frequent_lines(odd_docs.limit(0), scratch + "-none").count() == 0
