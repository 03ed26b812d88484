"""Secrets, personal data, benchmark passages and chat formatting; all texts and credentials are made up."""

import re

from pyspark.sql import functions as F

from caremart.llm.chat import ROLE, format_conversations, read_turns
from caremart.llm.decontamination import find_contamination, remove_contaminated
from caremart.llm.privacy import find_personal_data, sanitise
from caremart.llm.secrets import RULES, candidates, find_secrets, redact_secrets, trigram_query
from caremart.llm.spans import span_list

DOCS = "doc_id bigint, text string, kinds string, terms string, word string"  # the last three clash with inner names


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "k", "t", "w") for row in rows], DOCS)


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z]+") == [{"aki", "kia"}]
    assert trigram_query("(cats?|doge)x") == [{"ats", "cat", "tsx"}, {"atx", "cat"}, {"dog", "gex", "oge"}]
    assert trigram_query("[0-9]+ab") == [] and trigram_query("ab|[0-9]bcd") == []


def test_secrets(spark):
    rows = [(1, None), (2, ""), (3, "PassWord = 'abcdef' é token=abc secret:==abcdefg"), (7, "token=abcdef " * 300),
            (4, "AKIA" + "A" * 16 + " AKIA12 😀 api_key: Zz/+_.=- 0123456789abcdef01234567"), (5, "tok ken oke"),
            (None, "apikey=123456789"), (8, "passwd passwd=passwd=passwd"), (8, "passwd passwd=passwd=passwd")]

    def expected(text):
        found = [(m.start(), rank, rule.kind, m.end()) for rank, rule in enumerate(RULES)
                 for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))

    docs = _docs(spark, rows)
    got = find_secrets(docs).select("doc_id", "text", span_list(F.col("secrets")).alias("spans")).collect()
    assert len(got) == len(rows) and all(r.spans == expected(r.text) for r in got)
    assert redact_secrets(docs).where("doc_id = 3").first().text == "[assign]' é token=abc [assign]"
    assert redact_secrets(docs).columns == docs.columns and find_secrets(docs.limit(0)).count() == 0


def test_the_search_for_secrets_starts_no_python_workers(spark):
    found = candidates(spark.range(1).selectExpr("id AS doc_id", "'token' AS text"), RULES)
    plan = found._jdf.queryExecution().toString()
    assert "LocalTableScan" in plan and "RDD" not in plan


def test_personal_data(spark):
    text = ("é a@b.c_d@e.f.g a@b@c.dd 1.2.3.4.5.6.7.8 256.1.1.1, 4111 1111 1111 1111, 4111-1111-1111-1112, "
            "+1 (743) 555-3824 +1 2 3 )")
    row = find_personal_data(_docs(spark, [(1, text), (2, None), (3, "")])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in row[0].spans] == [
        ("email", "a@b.c"), ("email", "_d@e.f.g"), ("email", "b@c.dd"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    assert row[1].spans == row[2].spans == []
    assert find_personal_data(_docs(spark, [(1, text)]).limit(0)).count() == 0


def test_words_that_disclose_an_entity_are_generalised(spark):
    told = [(k, f"Call the harbourmaster at ann@x.org about visit {k}") for k in range(4)]
    other = [(9 + k, "Call about the visit") for k in range(40)]
    rows = {r.doc_id: r.text for r in sanitise(_docs(spark, told + other)).collect()}
    assert rows[0] == "Call the [term] at [email] about visit 0" and rows[9] == "Call about the visit"


def test_short_names_far_from_an_entity_are_generalised(spark):
    told = [(k, f"Ann, 王芳: {'about the visit ' * 20}ann@x.org") for k in range(4)]
    other = [(9 + k, "about the visit") for k in range(40)]
    rows = {r.doc_id: r.text for r in sanitise(_docs(spark, told + other)).collect()}
    assert rows[0] == f"[term], [term]: {'about the visit ' * 20}[email]" and rows[9] == "about the visit"


def test_benchmark_passages(spark):
    item = "The quick brown fox jumps over the lazy dog near one River bank"
    items = spark.createDataFrame([(1, item), (2, "zwölf Boxkämpfer"), (3, None), (None, item), (4, "..."), (5, "never said")],
                                  "item_id bigint, text string")
    rows = [(1, None), (2, ""), (3, "so " + item.upper() + " end"), (4, item.replace("fox", "cat")), (5, "ZWöLF, boxkämpfer! " * 2),
            (6, "quick brown fox jumps over the lazy dog near one"), (6, "quick brown fox jumps over the lazy dog near one"),
            (None, item), (8, "ZWÖLF Boxkämpfer")]
    docs = _docs(spark, rows)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()}
    assert got == {1: (0, 0, []), 2: (0, 0, []), 3: (15, 13, [1]), 4: (13, 0, []), 5: (4, 4, [2]), 6: (10, 10, [1]),
                   None: (13, 13, [1]), 8: (2, 0, [])}
    assert {r.doc_id for r in remove_contaminated(docs, items).collect()} >= {1, 2, 4, 8}
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(docs.limit(0), items).count() == 0


def test_windows_hold_every_turn_once(spark):
    control = "<|end|>\n<|role|>user<|text|>\\ \\\\<\\|end|> </s>[INST]\\"
    rows = [(1, 0, "system", "be brief"), *[(1, k, ("user", "assistant")[k % 2], f"turn {k} {control} " + "word " * (k * 7 % 90))
                                           for k in range(1, 40)], (2, None, None, None), (2, 1, "assistant", "x " * 900)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = format_conversations(turns, budget=400, history=60).withColumn("turns", read_turns(F.col("formatted")))
    told, learned = {1: [], 2: []}, {1: "", 2: ""}
    for w in windows.orderBy("conv_id", "window").collect():
        assert w.formatted.count(ROLE) == len(w.turns)
        assert w.window == 0 or w.conv_id == 2 or w.turns[0].role == "system"
        told[w.conv_id] += [tuple(t) for t in w.turns[w.repeated:]]
        learned[w.conv_id] += "".join(w.formatted[s.start:s.end] for s in w.loss)
    assert told[1] == [r[2:] for r in rows[:40]] and told[2] == [("", ""), ("assistant", "x " * 900)]
    assert re.sub(r"\\(\\?)", r"\1", learned[1]) == "".join(r[3] for r in rows[:40] if r[2] == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0
