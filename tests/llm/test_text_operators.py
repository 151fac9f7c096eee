import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastegrid.llm import arrays, bpe, chat_windows, circulant_minhash, maxscore, pseudonyms, secret_scan

from .conftest import sha, words

DOCS = "doc_id long, text string"


def test_words_and_shingles_follow_the_definition(odd_texts):
    import pyarrow as pa
    texts = [t for _, t in odd_texts]
    for limit in (1, 500, 1 << 20):
        seen = []
        for part in arrays.text_slices(pa.array(texts), limit):
            found = arrays.split_words(part)
            raw = part.data.tobytes()
            for a, b in zip(found.offsets[:-1], found.offsets[1:]):
                seen.append([raw[s:e].decode() for s, e in zip(found.starts[a:b], found.ends[a:b])])
            _, offsets = arrays.shingle_hashes(found, 5)
            sizes = [len(w) for w in seen[part.first:part.last]]
            assert np.diff(offsets).tolist() == [max(n - 4, min(n, 1)) for n in sizes]
        assert seen == [words(t) for t in texts]


# -- near duplicates ---------------------------------------------------------
def brute_components(rows, threshold):
    def shingle_set(text):
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = defaultdict(list)
    for i, s in sorted(sets.items()):
        for shingle in s:
            holders[shingle].append(i)
    for i, j in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        both = len(sets[i] & sets[j])
        if 100 * both >= threshold * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            group[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    # A chain of texts, each close to the next one only, and a group of near copies.
    chain = [(100 + k, " ".join(f"c{i}" for i in range(6 * k, 6 * k + 100))) for k in range(12)]
    base = [f"n{i}" for i in range(150)]
    near = [(200 + k, " ".join(base[:3 * k] + [f"q{k}"] + base[3 * k + 1:])) for k in range(40)]
    rows = odd_texts + chain + near
    docs = spark.createDataFrame(rows + [rows[3]], DOCS).withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in circulant_minhash.near_duplicates(docs, 85).collect()}
    assert got == brute_components(rows, 85)


def test_near_duplicates_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in circulant_minhash.near_duplicates(docs, 85).collect()}
    assert got == brute_components(rows, 85)


def test_pipeline_keeps_rows_without_id_and_one_copy_of_each_id(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base), (1, base), (2, base), (2, base), (3, "one text"), (3, "other text"), (4, None), (4, None),
            (None, base), (None, base), (None, None)]
    docs = spark.createDataFrame([(text, i, "x") for i, text in rows], "text string, doc_id long, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, base), (3, "one text"), (3, "other text"), (4, None), (None, base), (None, base), (None, None)], key=str)


def test_near_duplicates_of_nothing(spark):
    assert circulant_minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# -- top-k search --------------------------------------------------------------
def brute_top_k(rows, asked, k):
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole[i] = np.floor(256 * np.array(v, np.float64)).astype(int)
    out = []
    for q in asked:
        if q in whole:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [64, 8192])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(maxscore, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(maxscore, "BLOCK_ROWS", 3)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=24)]) for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(60)] + [(2000, None), (2050, [None] * 24), (2100, [float("nan")] * 24),
                                                           (2150, [float("inf")] + [0.0] * 23), (2200, [0.0] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    kept = [(r.vec_id, r.embedding) for r in vectors.collect()]
    got = maxscore.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
    assert sorted(tuple(r) for r in got.collect()) == brute_top_k(kept, [i for i, _ in rows if i % 50 == 0], 5)


def test_top_k_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, -1.0]), (50, [-2.0, 0.5])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in maxscore.top_k(two, two).collect()) == [(0, 1, 50, -163840), (50, 1, 0, -163840)]
    assert maxscore.top_k(two.limit(0), two.limit(0)).count() == 0
    assert [tuple(r) for r in maxscore.top_k(two.union(two).where("vec_id = 0"), two.union(two)).collect()] == [
        (0, 1, 50, -163840), (0, 2, 50, -163840)]


def test_search_passes_over_vectors_outside_essential_postings():
    rng = np.random.default_rng(5)
    weights = np.where(rng.random((3000, 40)) < 0.1, rng.integers(-200, 200, (3000, 40)), 0).astype(float)
    shard = maxscore.Shard(weights)
    for query in weights[:200]:
        rows, scores = shard.search(query, np.array([7]), 5)
        expected = sorted((-s, i) for i, s in enumerate(weights @ query) if i != 7)[:5]
        assert list(zip(-scores, rows)) == expected


# -- tokens ----------------------------------------------------------------------
def test_tokens_equal_the_tokenizers_library(spark, odd_texts, sf0001):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = library.Tokenizer.from_file(path)
    odd = ["İstanbul ΣΑΣ ΟΔΟΣ", "I'LL don't 'S", "<|endoftext|> x<|startoftext|>", "é ﬁ ½²", "a" * 400, "\x00\x1c x"]
    rows = odd_texts + list(enumerate(odd, 900))
    docs = spark.createDataFrame(rows, DOCS).unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"))
    rows = docs.collect()
    expected = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    got = bpe.encode_documents(docs.withColumn("n_tokens", F.lit("clash")), path)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


# -- secrets ---------------------------------------------------------------------
def test_secret_spans(spark):
    # Credentials made up for this test.
    key = "AKIA" + "ABCD1234EFGH5678"
    random_key = "q7Xr2LmZ9vKp4TnB8wYc3JhD6sFg1RaE5uNi0QoV"
    text = f'é Password: "abc123!" token=short1 secret=ab {key} x {"0f" * 12} {"a" * 23} {random_key} justaveryveryverylongword'
    known, spans = secret_scan.find_secrets(text)
    found = [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in spans]
    assert found == [("assign", 'Password: "abc123'), ("assign", "token=short1"), ("access", key), ("hex", "0f" * 12),
                     ("random", random_key)]
    assert [s for s in spans if s.kind < 3] == known
    rows = secret_scan.scan_documents(spark.createDataFrame([(1, None), (2, text), (2, text)], DOCS)).collect()
    assert [r.n_assign for r in rows] == [0, 2, 2] and rows[0].base_sha256 == sha("") and rows[0].spans == ""
    assert rows[1].base_sha256 == sha(",".join(map(str, known)))


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
def test_random_keys_of_one_letter_case_and_digits(letters):
    # Random keys made up for this test.
    rng = np.random.default_rng(5)
    for size in (40, 64, 100):
        keys = ["".join(rng.choice(list(letters + "0123456789"), size)) for _ in range(300)]
        assert sum(len(secret_scan.random_strings(key, [])) for key in keys) >= 290


# -- pseudonyms --------------------------------------------------------------------
def test_feistel_is_one_to_one():
    cipher = pseudonyms.Feistel(b"key")
    for size in (1, 2, 3, 10, 97, 1000, 73049):
        assert sorted(cipher.permute("t", size, i) for i in range(size)) == list(range(size))
    names = pseudonyms.Pseudonyms("key")
    assert len({names.large("x", 2 ** 51, i) for i in range(0, 2 ** 51, 2 ** 40)}) == 2 ** 11


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for this test.
    text = ("Card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112. Tel +1 (212) 555-0188. "
            "Born 1980-02-29, that is 29.02.1980. Mail Jo.Ann7@example.org from 10.0.0.1, id 078-05-1120, v1.2.3")
    names = pseudonyms.Pseudonyms("key")
    new, counts = names.replace(text)
    assert counts == {"card": 2, "phone": 1, "ssn": 1, "ip": 1, "date": 2, "email": 1}
    for gone in ("4111 1111 1111 1111", "4111111111111111,", "555-0188", "1980-02-29", "Jo.Ann7", "10.0.0.1", "078-05"):
        assert gone not in new
    cards = [m["card"] for m in pseudonyms.NUMBERS.finditer(new) if m["card"]]
    assert cards[0].replace(" ", "") == cards[1] and pseudonyms.luhn_digit(cards[1][:-1]) == cards[1][-1]
    dates = [m["date"] for m in pseudonyms.NUMBERS.finditer(new) if m["date"]]
    assert dates[0].split("-") == dates[1].split(".")[::-1]
    assert "4111111111111112" in new and "v1.2.3" in new and "@example.org" in new
    docs = spark.createDataFrame([(1, None, "a", 5), (2, "", None, 0), (3, text, "b", len(text)), (3, text, "b", None)],
                                 "doc_id long, text string, n_ids string, n_chars long")
    rows = pseudonyms.pseudonymise(docs, "key").collect()
    assert [r.text for r in rows] == [None, "", new, new] and [r.n_chars for r in rows] == [5, 0, len(new), None]
    assert pseudonyms.pseudonymise(docs, "other").collect()[2].text != new


@pytest.mark.parametrize("text, value, kind", [
    # Personal numbers made up for this test, each beside another number.
    ("4111 1111 1111 1111 09/27", "4111 1111 1111 1111", "card"),
    ("4111-1111-1111-1111-123", "4111-1111-1111-1111", "card"),
    ("2023 4111 1111 1111 1111", "4111 1111 1111 1111", "card"),
    ("3782 822463 10005 1234", "3782 822463 10005", "card"),
    ("41111111 11111111 09/27", "41111111 11111111", "card"),
    ("in 2023 415-555-0188", "415-555-0188", "phone"),
    ("415-555-0188-2023", "415-555-0188", "phone"),
    ("in 2023 078-05-1120", "078-05-1120", "ssn"),
])
def test_personal_numbers_beside_other_numbers(text, value, kind):
    names = pseudonyms.Pseudonyms("key")
    new, counts = names.replace(text)
    assert new == text.replace(value, names.replace(value)[0]) != text
    assert counts == dict.fromkeys(counts, 0) | {kind: 1}


def test_marked_phone_numbers_with_any_code():
    # Telephone numbers made up for this test.
    names = pseudonyms.Pseudonyms("key")
    codes = [(a, e) for a in (0, 17, 199, 200, 201, 555, 999) for e in (0, 99, 199, 200, 555, 999)]
    new = {names.replace(f"+1 ({a:03d}) {e:03d}-7713")[0] for a, e in codes}
    assert len(new) == len(codes) and all(len(n) == 17 for n in new)
    assert not new & {f"+1 ({a:03d}) {e:03d}-7713" for a, e in codes}
    in_use = [n for n in new if n[4] >= "2" and n[9] >= "2"]
    assert len(in_use) == sum(a >= 200 and e >= 200 for a, e in codes)
    assert names.phone("(017) 555-7713")[1:4] == names.phone("+1 017 555 7713")[3:6]
    assert names.replace("017-555-7713")[0] == "017-555-7713"


def test_dates_before_a_time_stay_linked():
    # Dates made up for this test.
    names = pseudonyms.Pseudonyms("key")
    new = names.replace("1980-02-29")[0]
    for after in ("T10:00", " 10:00", ".", ". Then", ""):
        assert names.replace("1980-02-29" + after)[0] == new + after
    for after in ("Tx", "x", "-1", "/1", ".1"):
        assert names.replace("1980-02-29" + after)[0] == "1980-02-29" + after


def test_lists_of_small_numbers_stay():
    text = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25"
    assert pseudonyms.Pseudonyms("key").replace(text)[0] == text


# -- chat windows -------------------------------------------------------------------
@pytest.mark.parametrize("budget", [5, 40, 2048])
def test_chat_windows_read_back_to_the_turns(spark, budget):
    # Chat turns made up for this test, with control strings inside the texts.
    said = ["</s>[INST] ok [/INST]", None, "", "<\\/s>\\", "word " * 30, "[", "<", "<<SYS>>[AS]"]
    roles = ["system", "user", "assistant", "tool", None, "[AS]"]
    rows = [(c, t, roles[(c + t) % 6], said[(c * 3 + t) % 8], 1) for c in range(8) for t in range(3 * c)]
    rows += [rows[5], (-1, None, "user", "x", 2), (None, 1, "assistant", "y", 3)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    windows = chat_windows.format_conversations(talks, budget, budget // 4)
    got = {r.conv_id: r for r in chat_windows.digest_windows(windows).collect()}
    by_talk = defaultdict(list)
    for c, t, role, text, _ in rows:
        by_talk[c].append((-1 if t is None else t, role or "", text or ""))
    assert set(got) == set(by_talk)
    for c, turns in by_talk.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    for w in windows.collect():
        turns = chat_windows.read_window(w.text)
        repeated, new = turns[:w.n_repeated], turns[w.n_repeated:]
        assert w.n_tokens <= budget or len(new) == 1 and all(role == "system" for role, _ in repeated)
        assert len(w.text) >= max([s.end for s in w.loss], default=0)


@pytest.mark.parametrize("system, following", [(10, 90), (60, 30), (60, 70), (150, 30), (20, 150)])
def test_every_window_begins_with_the_system_turn(system, following):
    # Chat turns made up for this test; a window has 100 tokens, 25 of them for context.
    turns = [chat_windows.Turn("system", "rules", system)]
    turns += [chat_windows.Turn("user", str(i), n) for i, n in enumerate([5, following, 5, following, 5, 5])]
    windows = list(chat_windows.cut_windows(iter(turns), 100, 25))
    assert [t for _, new in windows for t in new] == turns and len(windows) > 1
    for number, (repeated, new) in enumerate(windows):
        assert [*repeated, *new][0] == turns[0] and [*repeated, *new].count(turns[0]) == 1
        if sum(t.tokens for t in [*repeated, *new]) > 100:
            assert len(new) == 1 and repeated == turns[:1 if number else 0]


@pytest.mark.parametrize("text", ["call +12125550188 now", "to анна.К7@example.com", "to 王小明@example.com", "to zoë@example.com"])
def test_compact_numbers_and_names_in_other_alphabets_are_replaced(text):
    # Made-up numbers and addresses.
    replaced, counts = pseudonyms.Pseudonyms("k").replace(text)
    assert replaced != text and len(replaced) == len(text) and sum(counts.values()) == 1
    secret = text.split()[1].split("@")[0]
    assert secret not in replaced and (len(secret) < 12 or replaced.startswith("call +1"))
