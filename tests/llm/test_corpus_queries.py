"""The queries over a whole corpus against plain Python; all texts, turns, credentials and vectors are made up."""

import hashlib
import math
import os
import re
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caremart.llm import decontamination, knn, languages, licenses, packing, privacy, secrets, simhash, token_store
from caremart.llm.chat import conversation_digests, format_conversations

DRAW = Random(11)
WORDS = [f"{a}{b}" for a in ("river", "mill", "stone", "zwölf", "城") for b in ("", "s", "x", "2")]
say = lambda count: " ".join(DRAW.choice(WORDS) for _ in range(count))
ITEMS = {"a": say(25), "b": say(14), "c": "zwölf stones", "d": None}
DATA = ["ann@x.org", "a@b@c.d.e", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+1 (743) 555-3824", "+12", "token=abcdefg", "API_KEY: 'xyz123'", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2]


def _text(k):
    parts = [say(DRAW.randrange(1, 60)) for _ in range(4)] + DRAW.sample(DATA, k % 4)
    if k % 5 == 0:
        words = ITEMS["ab"[k % 2]].split()
        at = DRAW.randrange(4)
        parts.append(" ".join(words[at:at + 12]).upper())
    DRAW.shuffle(parts)
    return ". ".join(parts)


TEXTS = {k: _text(k) for k in range(60)} | {60: None, 61: "", 62: "?!", 63: "zwölf, STONES"}
hexed = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, ("en", "de")[k % 2], "web", 1) for k, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(k, [DRAW.gauss(0, 1) for _ in range(8)], 1) for k in range(50)] + [(60, None, 1), (80, [math.nan] * 8, 1)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_personal_data_equals_plain_patterns(spark, corpus):
    digits = lambda value: [int(d) for d in re.sub("[^0-9]", "", value)]
    luhn = lambda d: sum(sum(divmod(2 * x, 10)) if k % 2 else x for k, x in enumerate(reversed(d))) % 10 == 0
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)}
    rows = {r.doc_id: r for r in privacy.corpus_personal_data(spark, corpus).collect()}
    assert rows.keys() == TEXTS.keys()
    for k, text in TEXTS.items():
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
                 for kind, (pattern, valid) in kinds.items()}
        assert [rows[k][f"n_{kind}"] for kind in kinds] == [len(spans) for spans in found.values()]
        assert rows[k].base_sha256 == hexed(",".join(span for spans in found.values() for span in spans))


def test_secrets_equal_plain_patterns(spark, corpus):
    rules = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for row in secrets.corpus_secrets(spark, corpus).collect():
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in
                       enumerate(rules.items()) for m in re.finditer(pattern, TEXTS[row.doc_id] or "") if len(m[group]) >= least)
        assert row.base_sha256 == hexed(",".join(span for *_, span in found))
        assert row.n_assign + row.n_access + row.n_hex == len(found)


def test_contamination_equals_plain_windows(spark, corpus):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in ITEMS.items():
        own = split(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(item)
    hits = 0
    for row in decontamination.corpus_contamination(spark, corpus).collect():
        words, hit, items = split(TEXTS[row.doc_id]), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= names
        hits += bool(hit)
        assert tuple(row) == (row.doc_id, len(words), len(hit), len(items), hexed(",".join(sorted(items))), bool(hit))
    assert hits > 8


def test_stored_and_packed_ids_are_those_of_the_library(spark, corpus):
    def ids(name, end):
        library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return {k: [*library.encode(t or "", add_special_tokens=False).ids, end] for k, t in TEXTS.items()}

    checksum = lambda values: crc32(b"".join(i.to_bytes(4, "little") for i in values))
    stored, start = ids("word_bpe_49k.json", 2), 0
    for row in token_store.stored_tokens(spark, corpus).orderBy("doc_id").collect():
        own = stored[row.doc_id]
        assert tuple(row) == (row.doc_id, start, len(own), checksum(own))
        start += len(own)
    packed, held = ids("byte_bpe_50k.json", 0), dict.fromkeys(TEXTS, 0)
    for row in packing.packed_corpus(spark, corpus).orderBy("doc_id", "start").collect():
        own = packed[row.doc_id]
        assert row.start == held[row.doc_id] and row.doc_tokens == len(own)
        assert row.ids_crc32 == checksum(own[row.start:row.start + row.length])
        held[row.doc_id] += row.length
    assert held == {k: len(own) for k, own in packed.items()}


def test_other_queries_return_every_row(spark, corpus):
    groups = {r.doc_id: r for r in simhash.near_copy_groups(spark, corpus).collect()}
    assert groups.keys() == TEXTS.keys() and {groups[60].component_id, groups[61].component_id} == {60}
    for row in languages.document_languages(spark, corpus).collect():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (row.doc_id in (60, 61, 62))
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in
               spark.read.parquet(f"{corpus}/embeddings.parquet").where("vec_id < 60").collect()}
    want = []
    for query in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query)[:20]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, knn.embedding_matches(spark, corpus).collect())) == want


def test_every_notice_is_found_in_running_text(spark, corpus):
    notices = licenses.NOTICES
    loud = lambda text, k: text.upper() if k % 2 else text.replace(" ", "\n* ")
    docs = [(k, f"{say(40)}. {loud(text, k)}. {say(40)}") for k, (_, text) in enumerate(notices)]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert sum((k, name) in found for k, (name, _) in enumerate(notices)) >= 0.99 * len(notices)
    assert licenses.licensed_documents(spark, corpus).count() == 0


def test_rare_languages_are_learned_from_any_number_of_documents(spark):
    docs = spark.createDataFrame([(k, f"{'abc' if k % 9 else 'xyz'} {k}", "en" if k % 9 else "rare") for k in range(300)],
                                 "doc_id bigint, text string, lang string")
    learned = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 3 <> 1")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2 ** 53
    sizes = learned.groupBy("lang").agg(F.lit(100_000_000_000).alias("count"), F.min(place).alias("place"))  # a pretended count
    assert languages.train_languages(docs, sizes).languages == ["en", "rare"]


def test_conversations_read_back_and_windows_fit_the_budget(spark):
    control = "</s>[INST] ok [/INST]"
    turns = [(-1, 0, "user", control), (-1, 1, "assistant", control), (5, 0, "user", None)]
    turns += [(1, k, ("user", "assistant")[k % 2], f"{say(DRAW.randrange(60))}\n\\ {control}") for k in range(60)]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, window int")
    rows = {r.conv_id: r for r in conversation_digests(frame).collect()}
    for conv in (-1, 1, 5):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (rows[conv].n_turns, rows[conv].turns_sha256) == (len(own), hexed("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(learned), hexed(learned))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = [len(library.encode(w.formatted, add_special_tokens=False).ids) for w in format_conversations(frame).collect()]
    assert len(sizes) > 5 and max(sizes) <= 1024
