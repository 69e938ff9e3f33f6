"""Corpus operators on small made-up rows, against brute force, exact round trips or known answers.

Every input has nulls, empty texts, repeated rows and an extra column whose name clashes with one
of an operator's own.
"""

import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tgraph.llm import (bpe, components, fingerprints, html_text, language_id, near_duplicates, nearest_neighbours, packing,
                        preferences, quality, token_counts)

ODD = ["", None, "  \n", "plain words, and more words.", "plain words, and more words.", "İstanbul ΣΑΣ don't 12½ <|endoftext|> a_b\x1cc",
       "日本語 текст 😀!!", "x" * 3000, "a b", "Word " * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, 0) for i, t in enumerate(ODD)] + [(3, ODD[3], "en", 1, 0)],
                                 "doc_id long, text string, lang string, rank int, length int")


def empty(docs):
    return docs.limit(0)


def test_encoding_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    rows = bpe.encode_and_decode(docs).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        ids = library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoding_digests(empty(docs)).count() == 0


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, size=64).collect()
    library = Tokenizer.from_file(bpe.vocabulary_path())
    used = {}
    pieces = {}
    for r in rows:
        ids = library.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        piece = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes()) and r["doc_tokens"] == len(ids)
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, parts in pieces.items():
        copies = 2 if doc_id == 3 else 1
        assert sum(length for _, length in parts) == copies * (len(library.encode(ODD[doc_id] or "", add_special_tokens=False).ids) + 1)
    assert packing.pack_documents(empty(docs)).count() == 0


def test_placements_fill_packs():
    rows = packing.place_lengths({100: 10, 60: 10, 40: 10, 7: 90}, 100)
    assert len({*rows[:, 3]}) and (rows[:, 4] + rows[:, 0] * rows[:, 2] <= 100).all()
    histogram = {3: 100_000, 2: 50_000, 1: 7}
    assert packing.place_lengths(histogram, 4096)[:, 3].max() < 98  # 400,007 tokens in 98 packs


def test_components_of_chains_and_cliques(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (7, 7)]
    rows = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, groups.values())) == [[*range(61)], [*range(100, 130)], [200, 201]]
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def joined_by_brute_force(values, radius):
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) % 2 ** 64).bit_count() <= radius:
                root[find(a)] = find(b)
    return {v: find(v) for v in values}


@pytest.mark.parametrize("bucket", [512, 8])
def test_near_links_miss_no_pair(spark, monkeypatch, bucket):
    monkeypatch.setattr(near_duplicates, "BUCKET", bucket)  # 8 makes large buckets, which are dealt out again
    random = np.random.default_rng(5)
    values = set()
    for _ in range(25):
        centre = int(random.integers(2 ** 63))
        values |= {centre ^ sum(1 << int(b) for b in random.choice(20, n, replace=False)) for n in (0, 1, 3, 4, 6, 8)}
    values = sorted(near_duplicates.signed(v) for v in values)
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in components.components(links).collect()}
    wanted = joined_by_brute_force(values, 3)
    partition = lambda of: sorted(sorted(v for v in values if of.get(v, v) == r) for r in {of.get(v, v) for v in values})
    assert partition(roots) == partition(wanted)


def test_near_duplicate_groups(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), ODD[r["doc_id"]] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["fingerprint"] == f"{bits:016x}"
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[3] == group[4] == 3 and group[7] == 7
    assert near_duplicates.near_duplicate_groups(empty(docs)).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark, docs):
    random = np.random.default_rng(1)
    texts = [" ".join(f"w{w}" for w in random.zipf(1.3, 400) % 5000) for _ in range(30)]
    rows = {r["doc_id"]: r for r in fingerprints.edit_sensitivity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    import hashlib
    for i, text in enumerate(texts):
        edited = text[:len(text) - len(text) // 2] + texts[(i + 1) % 30][:len(text) // 2]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_edited"] > rows[i]["near_next"]
    odd = fingerprints.edit_sensitivity(docs).collect()
    assert len(odd) == len(ODD) + 1 and len({r["fingerprint"] for r in odd if r["doc_id"] in (3, 4)}) == 1
    assert fingerprints.edit_sensitivity(empty(docs)).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    random = np.random.default_rng(2)
    marks = []
    for _ in range(20):
        bits = random.integers(0, 2, 256)
        for flips in (0, 3, 7, 8):
            other = bits.copy()
            other[random.choice(256, flips, replace=False)] ^= 1
            marks.append(np.packbits(other).tobytes().hex())
    marks.append(marks[0])
    found = {(r[0], r[1], r[2]) for r in fingerprints.near_fingerprints(spark.createDataFrame([(m,) for m in marks] + [(None,)], "fingerprint string")).collect()}
    distance = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    assert found == {(a, b, distance(a, b)) for a in {*marks} for b in {*marks} if a < b and distance(a, b) <= 7}


LANGUAGES = {"en": "the of and that with from have this were which their would about", "de": "der und nicht eine auch werden sich durch für über wurde können",
             "fr": "les des une dans pour qui été avec être cette même aussi"}


def language_rows(n, seed):
    random = np.random.default_rng(seed)
    return [(seed * 1000 + i, " ".join(random.choice(LANGUAGES[lang].split(), 30)), lang) for i in range(n) for lang in LANGUAGES]


def test_languages_of_unseen_texts(spark, docs):
    schema = "doc_id long, text string, lang string"
    model = language_id.fit_languages(spark.createDataFrame(language_rows(40, 1) + [(0, None, "en"), (1, "x", None)], schema))
    unseen = language_rows(20, 2)
    rows = language_id.identify_languages(spark.createDataFrame(unseen, schema), model, keep=["doc_id", "lang"]).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95 and not any(r["rejected"] for r in rows)
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and odd[6]["rejected"]
    nothing = language_id.fit_languages(spark.createDataFrame([], schema))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    numerals = spark.createDataFrame([(1, "½ Ⅷ ② 7²"), (2, "½ the of and")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify_languages(numerals, model).orderBy("doc_id").collect()] == [True, False]


@pytest.mark.parametrize("missing", [*LANGUAGES])
def test_texts_of_an_unknown_language_are_rejected(spark, missing):
    schema = "doc_id long, text string, lang string"
    # made-up odd texts with a label: one word over and over, and one in the missing language
    odd = [(0, f"{words.split()[i]} " * 40, lang) for lang, words in LANGUAGES.items() for i in range(3)]
    odd += [(0, language_rows(1, 9)[[*LANGUAGES].index(missing)][1], next(lang for lang in LANGUAGES if lang != missing))]
    known = [r for r in language_rows(100, 5) + odd if r[2] != missing]
    model = language_id.fit_languages(spark.createDataFrame(known, schema))
    rows = language_id.identify_languages(spark.createDataFrame(language_rows(50, 6), schema), model, keep=["lang"]).collect()
    assert np.mean([r["rejected"] for r in rows if r["lang"] == missing]) > 0.95
    assert np.mean([r["rejected"] for r in rows if r["lang"] != missing]) < 0.02


def test_quality_rejects_noise_and_keeps_unseen_good_text(spark):
    random = np.random.default_rng(3)
    good = language_rows(60, 3)
    noise = [(90_000 + i, "".join(map(chr, random.integers(33, 126, 200))), "en") for i in range(10)]
    odd = [(95_000, None, "en"), (95_001, "", None), (95_002, "unknown tongue", "xx")]
    docs = spark.createDataFrame(good + noise + odd, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(d,) for d, _, _ in good[:120]], "doc_id long")
    rejected = {r["doc_id"] for r in quality.classify_quality(docs, trusted).collect() if r["rejected"]}
    assert rejected == {d for d, _, _ in noise}


def test_probabilities_of_a_context_add_up_to_one(spark):
    texts = spark.createDataFrame([("en", t, True) for _, t, _ in language_rows(5, 4)], "lang string, text string, training boolean")
    counts = quality.gram_counts(texts).collect()
    context = counts[0]["gram"] >> 8
    known = {r["gram"]: r["n"] for r in counts}
    every = [("en", g, n) for g, n in known.items()] + [("en", context << 8 | b, 0) for b in range(256) if context << 8 | b not in known]
    rows = quality.with_probabilities(spark.createDataFrame(every, "lang string, gram long, n long")).where(f"shiftright(gram, 8) = {context}").collect()
    assert len(rows) == 256 and abs(sum(r["p"] for r in rows) - 1) < 1e-9


def test_token_counts_equal_the_best_segmentation(docs):
    trie = token_counts.UnigramTrie({"▁": -3.0, "▁a": -2.0, "b": -1.0, "ab": -1.5, "▁ab": -4.0, "c": -2.0, "bc": -2.5})

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(found[-1][0] + size * token_counts.BYTE_SCORE, found[-1][1] + size)]
            options += [(found[i][0] + trie.pieces[word[i:end]], found[i][1] + 1) for i in range(end) if word[i:end] in trie.pieces]
            found.append(max(options, key=lambda o: o[0]))
        return found[-1][1]

    for text in ("ab", "abc abcb", "é", "", "bcbc cab"):
        assert trie.count(text) == sum(best("▁" + w) for w in text.split())
    rows = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[3] == rows[4] > 0


PAGE = """<!doctype html><html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies, yes.</div><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>
<div id=content><h2>A title</h2><p>First <b>para</b>graph, with a <a href=x>link</a>.<p>Short.<p>Another&nbsp;one &amp; more, of
course; a long sentence indeed.<script>var p = "</p>";</script></div><div class="sidebar"><p>Sidebar text, with commas, really.</p></div>
<form><label>Mail</label></form><section id="comments"><p>I like it, very much, indeed.</p></section><footer>(c) me</footer></body></html>"""


def test_article_text(spark):
    article = "A title First paragraph, with a link. Short. Another one & more, of course; a long sentence indeed."
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<article><p>x</article><nav>Menu</nav>", "x")],
                                  "page_id long, url string, html string, text string")
    rows = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages).collect()}
    assert rows == {1: (article, len(article)), 2: ("", 0), 3: ("", 0), 4: ("x", 1)}


def test_preferences_share_the_prompt_once(spark):
    # made-up chat turns
    chosen = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?"), ("assistant", "4")]
    rejected = chosen[:3] + [("assistant", "5"), ("user", "no")]
    turns = [(1, side, i, *t, 0) for side, c in ((True, chosen), (False, rejected)) for i, t in enumerate(c)]
    turns += [turns[0], (2, True, 0, "user", None, 0), (2, False, 0, "user", None, 0), (3, True, 0, "assistant", "only", 0), (None, True, 0, "user", "x", 0)]
    df = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string, part int")
    rows = {(r["pair_id"], r["part"]): r for r in preferences.format_preferences(df).collect()}
    learnt = lambda r: [r["text"][s["start"]:s["start"] + s["length"]] for s in r["learn"]]
    assert {*rows} == {(1, "prompt"), (1, "chosen"), (1, "rejected"), (2, "prompt"), (3, "chosen")}
    assert rows[1, "prompt"]["text"] == "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in chosen[:3]) and not rows[1, "prompt"]["learn"]
    assert learnt(rows[1, "chosen"]) == ["4<|end|>\n"] and learnt(rows[1, "rejected"]) == ["5<|end|>\n"]
    assert preferences.format_preferences(df, chunk_turns=1).where("pair_id = 1 and part = 'prompt'").count() == 3


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(900, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a third are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [float("nan")] * 16, "x"), (1003, [None] * 16, "x")]
    points = nearest_neighbours.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<float>, vector string"), "id", "v")
    found = {}
    for r in nearest_neighbours.search(nearest_neighbours.build_index(points, 11), points.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert {*found} == {*range(0, 900, 50)}
    hits = 0
    for q, got in found.items():
        far = np.sqrt(np.square(vectors.astype(float) - vectors[q].astype(float)).sum(axis=1))
        wanted = [int(i) for i in np.lexsort((np.arange(900), far)) if i != q][:10]
        assert all(abs(s - far[i]) < 1e-12 for i, s in got) and len(got) == 10
        hits += len({*wanted} & {i for i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    assert found[100] == [(i, 0.0) for i in range(101, 111)]


@pytest.mark.parametrize("offset", [0, 1000])
def test_neighbours_far_from_the_origin_and_repeated_rows(spark, offset):
    vectors = (np.random.default_rng(7).normal(size=(600, 16)) + offset).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2
    points = nearest_neighbours.usable_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v")
    found = {}
    for r in nearest_neighbours.search(nearest_neighbours.build_index(points, 11), points.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, got in found.items():
        far = np.square(vectors.astype(float) - vectors[q].astype(float)).sum(axis=1)
        assert len({*got}) == len(got) == 10
        hits += len({*got} & {int(i) for i in np.argsort(far)[1:11]})
    assert len(found) == 30 and hits >= 0.9 * 300


def test_neighbours_of_no_vectors(spark):
    none = nearest_neighbours.usable_vectors(spark.createDataFrame([], "id long, v array<float>"), "id", "v")
    assert nearest_neighbours.search(nearest_neighbours.build_index(none, 11), none).count() == 0


@pytest.mark.parametrize("part", ["<div a ", "<b>x, y. ", "<a b=\"c>x", "<!x ", "<li><b>x ", "<table><td>x "])
def test_malformed_pages_take_no_longer_than_others(part):
    started = time.process_time()
    html_text.article_text("<p>First, some text.</p>" + part * (500_000 // len(part)))
    assert time.process_time() - started < 20


def test_pages_without_end_tags(spark):
    pages = [(1, "u", "<body><div id=menu><a>Home</a></div><div><p>One, two.<p>Three &amp; four.<ul><li>five, <li>six.</ul>"), (2, None, None), (3, "u", "<p>Cut off, here <a href='x")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in sorted(found)] == ["One, two. Three & four. five, six.", "", "Cut off, here"]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
