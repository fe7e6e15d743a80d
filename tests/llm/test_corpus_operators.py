"""Corpus operators on small made-up documents, odd rows included, against brute force."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailstar.llm import contamination, jobs, licenses, lines, mixing, passages, quality, scoring, similarity, token_files, wrappers
from retailstar.llm.common import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, site string, token string, row int, n int, text_key int"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghiéß", k=RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


PASSAGE = prose(120)
BASE = prose(200)
ITEM = prose(40)


def made_up_documents():
    texts = [None, "", " \n\t", "one two", "One  two", BASE, BASE, BASE.upper(), PASSAGE, "a" * 900, prose(3000)]
    near = BASE.split(" ")
    for i in range(12):
        copy = list(near)
        copy[10 + 7 * i] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{prose(60)}\n{PASSAGE}\n{prose(60)}" for _ in range(4)]
    texts += [f"{prose(50)}\nRead more on our pages.\n{prose(30)}" for _ in range(12)]
    texts += [f"{prose(30)} {ITEM} {prose(30)}", f"{prose(30)} {ITEM[:60]}x{ITEM[61:]} {prose(9)}"]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4 // 2}", len(t or ""), "x", "x", 1, 1, 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id here at all.", None, None, None, None, None, None, None, None)]


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def word_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_chains_of_near_copies_keep_all_links(spark):
    """Copies of copies, edited at random: many share rare shingles with several others, but overlap enough with few."""
    chance = random.Random(3)
    latest = [chance.choices(WORDS, k=chance.randint(60, 150)) for _ in range(8)]
    texts = []
    for _ in range(250):
        i = chance.randrange(len(latest))
        copy = list(latest[i])
        for _ in range(chance.randint(1, 4)):
            copy[chance.randrange(len(copy))] = chance.choice(WORDS)
        texts.append(" ".join(copy))
        if chance.random() < 0.3:
            latest[i] = copy
    sets = [word_shingles(t) for t in texts]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = similarity.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_similar_documents_match_brute_force(docs, none):
    sets = {r[0]: word_shingles(r[1]) for r in ROWS if r[0] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = similarity.similar_documents(docs).collect()
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), component[i]) for i in sets}
    assert similarity.similar_documents(none).count() == 0


def test_shared_shingles_too_far_back_make_no_pair(spark):
    # Two sets of 100 shingles that overlap enough share at least 89, so the first shared one has 88 behind it in both.
    rows = [(0, 0), (11, 11), (11, 12), (12, 0), (None, 15)]
    places = spark.createDataFrame([(100, 100, *r) for r in rows], "n1 long, n2 long, p1 long, p2 long")
    assert [r[0] for r in places.select(similarity.reachable("1")).collect()] == [True, True, False, False, True]


def test_repeated_passages_match_brute_force(docs, none):
    texts = [(r[1] or "").encode() for r in ROWS]
    uses = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = []
    for row, text in zip(ROWS, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if uses[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, x in zip(text, gone) if not x)
        expected.append((str(row[0]), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = passages.drop_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.kept_sha256) for r in got) == sorted(expected)
    assert passages.drop_repeated_passages(none).count() == 0


def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    model = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_str(model)
    got = token_files.read_token_files(token_files.write_token_files(docs, shared_folder(spark), model, length=16)).collect()
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4") for r in ROWS}
    start = 0
    for row in sorted(got, key=lambda r: r.start):
        expected = ids[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order) and len(got) == len(ROWS)
    assert token_files.read_token_files(token_files.write_token_files(none, shared_folder(spark), model)).count() == 0


def test_edit_distance_matches_plain_table():
    for _ in range(200):
        pattern, text = ("".join(RANDOM.choices("abc", k=RANDOM.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert contamination.best_distance(pattern, text) == min(row)


def test_benchmark_passages_are_found_despite_edits(spark, docs, none):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, prose(30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in contamination.find_benchmark_passages(docs, items).collect()}
    holders = [r[0] for r in ROWS if r[1] and ITEM[70:] in r[1]]
    assert {(d, i) for d, i, _ in found} == {(d, 1) for d in holders} and len(holders) == 2
    assert contamination.find_benchmark_passages(none, items).count() == 0
    assert contamination.drop_contaminated(docs, items).count() == len(ROWS) - 2


def test_notices_with_edits_and_exact_phrases(spark, none):
    # Notices with typing errors, made up for the test.
    texts = ["Relesed under the MIT Licence!", "CC-BY cc by", "GNU General\nPublic License", "clean prose about rights", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.label, s.first_word, s.exact) for s in r.spans] for r in licenses.find_notices(frame).collect()}
    assert [x[:2] for x in spans[0]] == [("mit", 0)]
    assert spans[1] == [("cc-by", 0, True), ("cc-by", 2, True)]
    assert ("gpl", 1, True) in spans[2] and ("gpl", 0, False) in spans[2]
    assert spans[3] == spans[4] == []
    assert licenses.find_notices(none).count() == 0


def test_quality_rules(docs, none):
    words = [b"a", b"b", b"c", b"d", b"e"]
    assert quality.repeated_words([*words, b"x", *words]) == 10
    assert quality.repeated_words([b"a"] * 7) == 7
    assert quality.duplicate_lines(["a", " ", " ", "a", "b"]) == 1
    assert quality.line_fault("Home | About | Contact") == "navigation"
    got = {r.doc_id: r for r in quality.assess_quality(docs).collect()}
    assert got[5].kept and not got[0].kept and not got[3].kept
    assert quality.assess_quality(none).count() == 0


def test_long_menus_and_symbol_noise_are_faults():
    # Corrupted lines, made up for the test.
    assert quality.line_fault(" | ".join(WORDS[:40]) + ".") == "navigation"
    assert quality.line_fault(" ".join(f"{w}{'#*$%&'[i % 5] * 3}" for i, w in enumerate(WORDS[:40]))) == "symbols"
    assert quality.line_fault("Smith & Sons & Co. paid $5 for 10% of R&D.") is None
    assert quality.line_fault(prose(60) + " Fees | taxes | " + prose(60)) is None


def test_quality_verdict_agrees_with_labels(spark, sf001):
    verdicts = quality.assess_quality(jobs.table(spark, sf001, "documents")).select("doc_id", "kept")
    rows = verdicts.join(jobs.table(spark, sf001, "labels"), "doc_id").collect()
    junk, clean = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    assert sum(junk) <= 0.05 * len(junk) and sum(clean) >= 0.95 * len(clean)


def test_kept_documents_lose_their_failed_lines(spark, none):
    good = prose(40)
    frame = spark.createDataFrame([(1, f"Home | About | Contact\n{good}", 1), (2, "Home | About", 1)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in quality.keep_good_documents(frame).collect()] == [(1, good, len(good))]
    assert quality.keep_good_documents(none).count() == 0


def test_pieces_encode_like_whole_texts():
    model = jobs.tokenizer_file()
    encode, whole = token_files.Encoder(model), token_files.Tokenizer.from_str(model)
    rng = random.Random(8)
    parts = ["word", "Éa", "it's", " ", "  ", "\n", "\n\n", "12", "...", "\t", "\u00a0", "\r", "<|endoftext|>", "'s", "漢字", "\x1c", "e\u0301"]
    texts = ["".join(rng.choices(parts, [9, 9, 3, 30, 5, 5, 3, 3, 3, *[0.3] * 8], k=rng.randint(0, 30))) for _ in range(4000)]
    for text in texts:
        assert encode(text).tolist() == [*whole.encode(text, add_special_tokens=False).ids, token_files.END_ID], repr(text)
    assert encode.by_piece and len(encode.known) > 10
    together = token_files.Encoder(model)
    assert [ids.tolist() for ids in together.encode_all(texts)] == [encode(text).tolist() for text in texts]


def test_new_pieces_of_many_texts_are_encoded_in_one_go(monkeypatch):
    encode, calls = token_files.Encoder(jobs.tokenizer_file()), []
    monkeypatch.setattr(encode, "_encode", lambda texts, run=encode._encode: calls.append(texts) or run(texts))
    assert len(list(encode.encode_all([f"text {n}\nof words" for n in range(500)]))) == 500
    assert len(calls) == 2  # white space, then all words


def test_site_lines(docs, none):
    got = lines.drop_site_boilerplate(docs).collect()
    shared = "Read more on our pages."
    assert len(got) == len(ROWS) and sum(r.n_dropped for r in got) == sum(shared in (r[1] or "") for r in ROWS)
    assert not any(shared in r.text for r in got)
    assert lines.drop_site_boilerplate(none).count() == 0


def test_mixing_meets_target_shares(spark, none):
    rows = [(i, prose(20), "en" if i % 4 else "fr", "big" if i % 10 else "small", 1) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    targets = {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 0.6, "fr": 0.4}}
    mixed = mixing.mix_documents(frame, targets, token_share=0.3)
    total = mixed.agg(F.sum("mix.n_tokens")).first()[0]
    for column, shares in targets.items():
        for r in mixed.groupBy(column).agg(F.sum("mix.n_tokens").alias("n")).collect():
            assert abs(r.n / total - shares[r[column]]) < 0.05
    assert abs(total / 80000 - 0.3) < 0.03
    assert mixing.mix_documents(none).count() == 0


def test_mixing_takes_small_cells_whole(spark):
    rows = [(i, prose(20), "en", "big" if i % 10 else "small") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = dict(mixing.mix_documents(frame, {"source": {"big": 0.8, "small": 0.2}}).groupBy("source").count().collect())
    assert taken["small"] == 200 and abs(taken["big"] - 1600) < 80


def test_copies_of_taken_documents_meet_every_target(spark):
    rows = [(i, prose(20), "efgs"[(i % 10 > 5) + (i % 10 > 7) + (i % 10 > 8)], "one", "x") for i in range(3000)]
    rows[0] = (0, "a" * 80_000, *rows[0][2:])  # a single very long word
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix string")
    mixed = mixing.mix_documents(frame, {"lang": dict.fromkeys("efgs", 0.25)})
    tokens = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.expr("mix.n_tokens * mix.copies")).alias("n")).collect()}
    assert all(abs(n / sum(tokens.values()) - 0.25) < 0.02 for n in tokens.values())


def test_scores_separate_held_out_documents(spark, none):
    def text(good):
        return " ".join(RANDOM.choices(WORDS[:60] if good else WORDS[40:100], k=80))

    rows = [(i, text(i % 2)) for i in range(300)] + [(300, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    target = frame.where("doc_id % 2 = 1 and doc_id < 150").select("doc_id")
    scores = {r.doc_id: r.score for r in scoring.cross_entropy_difference(frame, target).collect()}
    assert scores.pop(300) is None
    held_out = sorted((s, i % 2) for i, s in scores.items() if i >= 150)
    assert sum(good for _, good in held_out[75:]) >= 70
    assert scoring.cross_entropy_difference(none, target).count() == 0


def test_scores_match_plain_bigram_models(spark):
    texts = ["a b a b c a", "a b", "c c d", "b a d a b", "e", "a"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # "c" stands once in the target, too rarely for the vocabulary, as do "d" and "e", and all pairs but one.
    vocabulary, frequent = {"a", "b", "?", "$"}, {("a", "b")}

    def pairs_in(text):
        words = [w if w in vocabulary else "?" for w in text.split()]
        return list(zip(["$", *words], [*words, "$"]))

    def model(chosen, amount):
        found = [p for t in chosen for p in pairs_in(t)]
        share = amount / len(found)
        pairs = {p: n * share for p, n in Counter(found).items() if p in frequent}
        words = Counter(w for _, w in found)
        single = {w: (words[w] * share + 0.1) / (amount + 0.1 * len(vocabulary)) for w in vocabulary}
        return lambda c, w: (pairs.get((c, w), 0) + 10 * single[w]) / (sum(n for p, n in pairs.items() if p[0] == c) + 10)

    amount = sum(len(pairs_in(t)) for t in texts[:2])
    target, corpus = model(texts[:2], amount), model(texts, amount)
    assert all(abs(sum(m(c, w) for w in vocabulary) - 1) < 1e-9 for c in vocabulary for m in (target, corpus))
    got = {r.doc_id: r for r in scoring.cross_entropy_difference(frame, frame.where("doc_id < 2").select("doc_id")).collect()}
    for i, text in enumerate(texts):
        gains = [np.log(target(*p) / corpus(*p)) for p in pairs_in(text)]
        assert got[i].n_tokens == len(text.split()) and abs(got[i].score - np.mean(gains)) < 1e-9


def test_scores_are_the_same_in_many_passes(spark, monkeypatch):
    texts = [" ".join(RANDOM.choices(WORDS[:12], k=60)) for _ in range(20)] + ["", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = frame.where("doc_id < 10").select("doc_id")

    def scores():
        return {r.doc_id: (r.n_tokens, r.score) for r in scoring.cross_entropy_difference(frame, target).collect()}

    once = scores()
    monkeypatch.setattr(scoring, "PAIRS_AT_ONCE", 30)
    several = scores()
    assert once.keys() == several.keys() and several[20] == several[21] == (0, None)
    assert all(several[i][0] == 60 and abs(several[i][1] - once[i][1]) < 1e-9 for i in range(20))


def test_held_out_toxic_documents_stand_out(spark, sf001, tmp_path):
    labels = jobs.table(spark, sf001, "labels")
    held_out = "pmod(xxhash64(doc_id), 2) = 0"
    labels.where(f"not {held_out}").write.parquet(f"{tmp_path}/labels.parquet")
    jobs.table(spark, sf001, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.corpus_scores(spark, str(tmp_path)).join(labels.where(held_out), "doc_id").where("quality = 1").collect()
    for column, sign in (("toxicity", 1), ("score", -1)):
        toxic, harmless = ([sign * r[column] for r in rows if r.toxic == t] for t in (1, 0))
        above = np.mean([[x > y for y in harmless] for x in toxic])
        assert above > 0.65


def test_articles(spark):
    # Pages made up for the test, one with missing end tags.
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li>Home</ul></nav><div class='ad'>Buy</div>"
        "<article><h1>News &amp; more</h1><p>First\n  <b>bold</b> text<br>goes on<p>Second {}</article>"
        "<div class='comments'><p>me too</p></div><footer>(c)</footer></body></html>"
    )
    plain = "<body><div id=top>Site</div><div id=text><p>One {}</p><p>Two {}</p></div></body>"
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(i, "http://b.example/", plain.format(i, i)) for i in (3, 4)]
    frame = spark.createDataFrame([*pages, (5, None, None), (6, "http://a.example/", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_articles(frame).collect()}
    assert got[1] == "News & more\nFirst bold text goes on\nSecond 1"
    assert got[3] == "One 3\nTwo 3"
    assert got[5] == got[6] == ""
    assert wrappers.extract_articles(frame.limit(0)).count() == 0


def test_pipeline_handles_odd_rows(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 0 < got.count() < len(ROWS)
