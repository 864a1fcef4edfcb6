"""Corpus operators against brute force, public tokenizer libraries and typed
answers, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F

from tillwise.llm import (
    byte_bpe, decontaminate, language, licences, passages, pii, simhash, token_counts, url_rules, vector_links,
)
from tillwise.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string"
PROSE = " ".join(f"word{i % 97}x{i % 31} and{i % 13}" for i in range(60))
ODD_TEXTS = [
    None, "", "   \n\t", "!!!", "one", "Ünïcode ÄÖ ß İ K Ω", "a b　c", "日本語のテキスト", "<|endoftext|> x<|startoftext|>",
    "don't we'll THEY'RE 12345 3.14", "é é ́", "tab\tand\r\nlines\x0b\x0c \x1c \x85 end  ", "aaaa" * 3000, "x " * 5000, PROSE,
    "emoji 👩‍👩‍👧 done.", "ſt K ǅ",
]


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)  # one row is there twice


def by_id(frame, *columns):
    return {row[0]: tuple(row)[1:] if len(columns) != 1 else row[1] for row in frame.select("doc_id", *columns).collect()}


def test_token_counts_equal_the_library(spark, odd):
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = by_id(odd.withColumn("n", token_count := token_counts.token_count(spark, F.col("text"), path)), "n")
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert odd.limit(0).select(token_count).count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.TokenCodec(spark, path)
    frame = odd.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids")))
    for i, (ids, back) in by_id(frame, "ids", "back").items():
        text = ODD_TEXTS[i] or ""
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:40]
        assert bytes(back) == text.encode()


def test_merging_stops_where_no_pair_has_a_rank():
    ranks = {("a", "b"): 0, ("ab", "c"): 2, ("b", "c"): 1}
    assert token_counts.symbols_left(list("abc"), ranks) == 1
    assert token_counts.symbols_left(list("bcab"), ranks) == 2
    assert token_counts.symbols_left([], ranks) == 0


@pytest.mark.parametrize("set_bytes", [1 << 20, 150])
def test_benchmark_windows(spark, set_bytes):
    item = "One two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (8, "other words"), (9, None), (None, "no id")], "item_id bigint, text string")
    docs = spark.createDataFrame([
        (1, "so: ONE, two three four five six seven eight nine ten - end", "", ""),
        (2, "one two three four five six seven eight nine 10 eleven", "", ""),
        (3, "a short item, and a short-item; other words", "", ""), (4, None, "", ""), (5, "", "", ""), (6, "no id", "", ""),
    ], SCHEMA)
    hits = decontaminate.benchmark_hits(F.col("text"), benchmark, set_bytes=set_bytes)
    found = {i: (h.n_words, h.words, h.items) for i, h in by_id(docs.withColumn("h", hits), "h").items()}
    assert found == {
        1: (12, [*range(1, 11)], [7]), 2: (11, [], []), 3: (9, [1, 2, 5, 6, 7, 8], [8]),
        4: (0, [], []), 5: (0, [], []), 6: (2, [0, 1], []),
    }
    assert sorted(by_id(decontaminate.decontaminate(docs, benchmark), "text")) == [2, 4, 5]
    cut = by_id(decontaminate.decontaminate(docs, benchmark, remove="spans"), "text")
    assert cut[1] == "so: end" and cut[3] == "a and a " and cut[4] is None and cut[2].endswith("eleven")
    none = benchmark.limit(0)
    assert decontaminate.decontaminate(docs, none).count() == 6


def test_languages_of_documents_that_the_model_has_not_seen(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    guess = language.guess_language(F.col("text"), model, docs)
    found = docs.where(held_out & F.col("lang").isNotNull()).select("lang", guess.alias("guess"))
    right, n = found.agg(F.avg((F.col("lang") == F.col("guess.lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.97


@pytest.mark.parametrize("clash", [False, True])
def test_all_benchmark_windows_are_found(spark, monkeypatch, clash):
    """Few different words, so that windows repeat within and across items; and hashes
    that are all alike."""
    if clash:
        monkeypatch.setattr(decontaminate, "_hashes", lambda words, starts, size: np.full(len(starts), 7, np.uint64))
    chance = np.random.default_rng(11)
    draw = lambda most: " ".join(chance.choice(["a", "b", "c"], chance.integers(0, most)))
    items = [(i % 25, draw(9)) for i in range(30)]
    known = decontaminate.WindowSet([(i, t.encode()) for i, t in items], 4)
    for text in [draw(40) + " x " + draw(9) for _ in range(40)]:
        words, hit, found = text.split(), set(), set()
        for item, own in ((item, own.split()) for item, own in items):
            size = min(4, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words)):
                if tuple(words[i : i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found.add(item)
        assert known.scan(text.encode()) == (len(words), sorted(hit), sorted(found))


def test_one_word_may_be_a_whole_file(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        data = lines.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(np.random.default_rng(3).choice(list("etaoinshrdluéß"), 300_000))
    texts = [letters, "a" * 5000, letters[:2048], "é" * 1500]
    found = byte_bpe.ByteEncoder(data).encode(t.encode() for t in texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark, odd):
    found = by_id(simhash.near_duplicate_texts(odd), "fingerprint", "component_id")
    prints = {i: brute_fingerprint(t) for i, t in enumerate(ODD_TEXTS)}
    assert {i: f"{p:016x}" for i, p in prints.items()} == {i: row[0] for i, row in found.items()}
    assert found[0][1] == found[1][1] == found[2][1] == 0
    assert simhash.near_duplicate_texts(odd.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({row[1] for row in found.values()})


def test_near_copies_are_dropped_by_text_not_by_key(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (2, "c"), (2, "d"), (2, "e"), (None, "e"), (3, "f"), (3, "f")]
    docs = spark.createDataFrame([(i, text(t), "", "") for i, t in rows], SCHEMA)
    found = [(r.doc_id, r.text.split("0")[0]) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(found, key=lambda r: r[1]) == [(None, "a"), (None, "b"), (1, "c"), (2, "d"), (2, "e"), (3, "f")]


def test_links_connect_what_all_pairs_would(spark):
    triples = simhash.index_positions()
    assert len(triples) == 20
    chance = np.random.default_rng(5)
    centres = chance.integers(0, 1 << 63, 30)
    flips = [sum(1 << int(b) for b in chance.choice(64, chance.integers(0, 6), replace=False)) for _ in range(600)]
    values = sorted({int(centres[i % 30]) ^ flip for i, flip in enumerate(flips)} | {0, (1 << 64) - 1})
    signed = [v - (v >> 63 << 64) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    group = {v: v for v in signed}
    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    assert {v: found.get(v, v) for v in signed} == group


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    ring = spark.createDataFrame([(900, 901), (901, 902), (902, 900), (950, 950)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(chain.union(ring)).collect()}
    assert found == {i: 0 for i in range(400)} | {900: 900, 901: 900, 902: 900}


@pytest.mark.parametrize("group_bytes", [16 << 20, 4000])
def test_vector_links_equal_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(vector_links, "BLOCK", 20)
    monkeypatch.setattr(vector_links, "GROUP_BYTES", group_bytes)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + chance.normal(size=8) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], 1), (203, (2 * np.array(rows[0][1])).tolist(), 0)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(300 + i, vector, 0) for i, vector in enumerate(odd)] + [(310, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.near_duplicate_vectors(frame).collect()}

    good = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if i < 300]
    linked = {i: {j for j, w, m in good if i != j and l == m and v @ w >= 0.98} for i, v, l in good}
    assert sum(map(len, linked.values())) > 300

    def lowest(i):
        seen, waiting = {i}, [i]
        while waiting:
            new = linked.get(waiting.pop(), set()) - seen
            seen |= new
            waiting += new
        return min(seen)

    assert found == {i: (len(linked.get(i, ())), lowest(i), lowest(i) == i) for i, _, _ in rows}
    assert vector_links.near_duplicate_vectors(frame.limit(0)).count() == 0
    same = {r.vec_id: r.component_id for r in vector_links.near_duplicate_vectors(frame, 1.0).collect()}
    assert len(same) == len(rows) and all(same[i] == i for i in range(200)) and same[201] == same[200] == 0 != same[202]


def test_url_rules(spark):
    rules = [
        url_rules.Rule("net", "/", "block"), url_rules.Rule("example.net", "/en/", "allow"),
        url_rules.Rule("example.net", "/en/x", "block"),
    ]
    urls = {
        "http://Example.NET/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.b.example.net/en/xy": ("a.b.example.net", "/en/xy", "example.net/en/x", "block"),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://x.org?u=http://a.net/": ("x.org", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, rule string")
    found = url_rules.judge_urls(pages, rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == urls
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: len(text))
    url_rules.write_rules([url_rules.Rule("ab.de", "/", "block"), url_rules.Rule("cd.de", "/", "allow")], str(tmp_path / "rules"))
    found = url_rules.DigestArray(str(tmp_path / "rules")).judge(["ab.de", "cd.de", "xy.de"], ["/"] * 3)
    assert found == [("ab.de/", "block"), ("cd.de/", "allow"), None]


def test_languages_of_held_out_texts(spark, odd):
    words = {"en": "the cat sat on this mat with three hats", "de": "der Hund schläft über dem großen Haus", "es": "el niño come pan con mucho queso"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words[lang].split())), lang, "") for i in range(30) for lang in words]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, None, "en", ""), (98, "x", None, "")], SCHEMA))
    assert model.guess("the mat")[0] == "en" and model.guess("großer Hundehaus")[0] == "de" and model.guess("quesos")[0] == "es"
    guesses = by_id(odd.withColumn("g", language.guess_language(F.col("text"), model, odd)), "g")
    assert all((guess.lang == "und") == (not any(map(str.isalpha, ODD_TEXTS[i] or ""))) for i, guess in guesses.items())
    assert all(0 <= guess.score <= 1 for guess in guesses.values())
    assert language.fit_languages(odd).guess("text") == ("und", 0.0)


def test_personal_data_is_replaced_alike(spark):
    # All of these persons, numbers and keys are made up for this test.
    texts = [
        "Write to Ann.Lee@mail.example.com or call +1 (555) 555-0123.", "ann: Ann.Lee@mail.example.com, Mrs Ann Lee",
        "Mr. Bo Li pays with 4111 1111 1111 1111 from 10.20.30.40", "г-н Иванов, token = \"" + "0a1b2c3d" * 5 + "\"", None, "", "Nothing here, 3 cats and 2.5 dogs.", "password=swordfish secret: \"ab12cd34ef\" tokens: many",
    ]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    found = by_id(pii.replace_personal_data(docs, "key"), "text")
    mail = re.search(r"\S+@\S+\.org", found[0])[0]
    assert mail in found[1] and "Ann" not in found[0] and "555-0123" not in found[0] and found[8] == found[0]
    assert re.fullmatch(r"Write to \w{3}\.\w{3}@\w+\.example\.org or call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[0])
    assert any(f"Mrs {name} " in found[1] for name in pii.WOMEN) and any(f"Mr. {name} " in found[2] for name in pii.MEN)
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", found[2])[0].replace(" ", "")
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card))]
    assert card != "4" + "1" * 15 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    assert re.match(r"г-н [А-Я][а-я]+, token = \"[0-9a-f]{40}\"$", found[3]) and "Иванов" not in found[3]
    assert [found[i] for i in (4, 5, 6)] == texts[4:7]
    assert re.fullmatch(r'password=[a-z]{9} secret: "[0-9a-f]{10}" tokens: many', found[7]) and "swordfish" not in found[7]
    assert by_id(pii.replace_personal_data(docs, "key"), "text") == found
    assert by_id(pii.replace_personal_data(docs, "other"), "text")[0] != found[0]


def test_secrets_are_replaced_whole(spark):
    # Invented for this test; none of them opens anything.
    long = "eyJ" + "aZ9-_x.Q" * 40
    secrets = {
        f"token: {long} end": long, "password=Tr0ub4dor&3": "Tr0ub4dor&3", "password=ab#longsecret": "ab#longsecret",
        "Password: Swordfish, then": "Swordfish", "DB_PASSWORD=hunter2hunter": "hunter2hunter", "API_KEY=k3y$k3y%k3y": "k3y$k3y%k3y",
        '{"Secret":"two words \\" more","n":"kept"}': 'two words \\" more', "pwd=me@home.org!tail": "me@home.org!tail",
        "<b>password: it's4us</b> kept": "it's4us", "Secret: wordsonly": "wordsonly",
    }
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(secrets)], SCHEMA)
    found = by_id(pii.replace_personal_data(docs, "key"), "text")
    for i, (text, secret) in enumerate(secrets.items()):
        before, after = text.split(secret)
        assert found[i].startswith(before) and found[i].endswith(after), found[i]
        made = found[i][len(before) : len(found[i]) - len(after)]
        assert len(made) == len(secret) and not any(part in made for part in re.findall(r"\w{4,}", secret)), found[i]
        assert sum(a == b for a, b in zip(made, secret) if a.isalnum()) < len(secret) / 2, found[i]


def test_values_of_every_format_are_found(spark):
    # Invented for this test; what stands in brackets is personal, the rest is not.
    texts = [
        "card [3782 822463 10005] ok", f"digest [{'0A1B2C3D' * 5}] ok", f"long [{'0a1b2c3d' * 20}] ok", "from [2001:db8::ff00:42:8329] at 12:30:45",
        "from [2001:0db8:0000:0000:0000:ff00:0042:8329], std::a::b", "call [030 12345678] or [020 7946 0958] now", "Authorization: Bearer [abcDEF123-456_789.xyz]",
        "ask [Dr. Anna Schmidt] and [Prof. Karl Meyer-Lang] soon", "pwd=[ab1] then", "password: \"[x1]\" then", "version 1.2.3.4 of Miss Universe", "the secret: nobody knows",
        "host [10.1.2.3], Version: 10.1.2.3",
    ]
    docs = spark.createDataFrame([(i, re.sub(r"[\[\]]", "", t), "s", "l") for i, t in enumerate(texts)], SCHEMA)
    docs = docs.withColumns({c: F.lit(5) for c in ("text_key", "stand_ins", "row")})
    result = pii.replace_personal_data(docs, "key")
    assert result.columns == docs.columns and result.where("text_key + stand_ins + row = 15").count() == len(texts)
    found = by_id(result, "text")
    for i, text in enumerate(texts):
        parts = re.split(r"\[(.*?)\]", text)
        fitting = re.fullmatch("(.+)".join(map(re.escape, parts[::2])), found[i])
        assert fitting and not {*fitting.groups()} & {*parts[1::2]}, found[i]
        for made, value in zip(fitting.groups(), parts[1::2]):
            assert value[:3] in ("Dr.", "Pro", "10.") or len(made) == len(value) and re.sub(r"\w", "", made) == re.sub(r"\w", "", value), (made, value)


def test_names_are_replaced_whole(spark):
    # These persons are made up for this test.
    names = [
        "Señor Juan Carlos García López", "Mr. McDonald", "Mr O'Brien", "Mrs. J. Smith", "Herr von Adelberg", "Mr J.R. Smith-O'Neil",
        "Señora Ana de la Cruz",
    ]
    docs = spark.createDataFrame([(i, f"Then {name}'s dog met us.", "", "") for i, name in enumerate(names)], SCHEMA)
    found = by_id(pii.replace_personal_data(docs, "key"), "text")
    for i, name in enumerate(names):
        address, *parts = re.findall(r"[^\W\d_]{3,}|^\w+", name)
        assert found[i].startswith(f"Then {address}") and found[i].endswith("'s dog met us.")
        assert not any(part in found[i] for part in parts if part != "von"), found[i]


def test_one_thing_has_one_stand_in_however_written(spark):
    # These persons, numbers and addresses are made up for this test.
    groups = [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
        ["+1 (555) 555-0123", "555-555-0123", "(555) 555-0123", "+1.555.555.0123"], ["+44 (0)20 7946 0958", "+442079460958", "+44 20 7946 0958"],
        ["Ann.Lee@mail.example.com", "ann.lee@Mail.example.com", "ANN.LEE@MAIL.EXAMPLE.COM"],
    ]
    names = ["Mr Smith", "Mr. Smith", "Mr. John Smith", "Mr JOHN SMITH", "Mr. J. Smith", "Mr Peter Smith", "Mr. Jones", "Señor Juan de la Cruz"]
    masked = [f"{i:02}****" for i in range(100)]  # all values of this format, so that none is free
    values = [value for group in [*groups, names, masked, ["********"]] for value in group]
    found = dict(pii.stand_ins(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect())
    assert found["********"] == "********" and len({found[m] for m in masked} - {*masked}) == 100
    plain = lambda text: re.sub(r"\(0\)|[^\w@]", "", text).lower()
    for group in groups:
        made = [plain(found[value])[-10:] for value in group]
        assert len({*made}) == 1 and made[0] != plain(group[0])[-10:], [found[value] for value in group]
        assert all(re.sub(r"\w", "x", a) == re.sub(r"\w", "x", found[a]) for a in group if "@" not in a)
    short, dotted, full, loud, initial, other, jones, cruz = [found[name].split(" ") for name in names]
    assert short[0] == "Mr" and dotted == ["Mr.", short[1]] and full[0] == "Mr." and full[2] == initial[2] == other[2] == short[1] != jones[1]
    assert loud == ["Mr", full[1].upper(), short[1].upper()] and full[1] != other[1] and re.fullmatch(r"[A-IK-Z]\.", initial[1])
    assert cruz[2:4] == ["de", "la"] and cruz[4] != "Cruz"


def test_stand_ins_are_distinct(spark):
    values = spark.range(3000).select(F.format_string("Mr Name%s", F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value"))
    found = pii.stand_ins(values, "key").collect()
    assert len(found) == len({r.stand_in for r in found}) == 3000
    assert not {r.stand_in for r in found} & {r.value for r in found}


def test_repeated_passages_keep_their_first_document(spark):
    chance = np.random.default_rng(8)
    own = lambda n: " ".join("".join(chance.choice(list("abcdefghij"), 6)) for _ in range(n))
    passage, line = own(70), own(10)
    texts = [f"{own(30)} {passage} {own(30)}", f"{line} {own(50)}", f"{own(7)} {passage}", f"{line} {own(40)}", None, "", "so " * 400, "so " * 400]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(passages.remove_repeated_passages(docs), "text", "words_removed")
    assert [found[i] for i in (0, 1, 3, 4, 5, 6)] == [(texts[i], 0) for i in (0, 1, 3, 4, 5, 6)]
    assert found[2][1] > 50 and texts[2].startswith(found[2][0][:40]) and found[7][1] > 300
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_lose_only_what_they_have_themselves(spark):
    """Also where two rows share an id or have none."""
    chance = np.random.default_rng(9)
    own = lambda n: " ".join("".join(chance.choice(list("abcdefghij"), 6)) for _ in range(n))
    passage, unique = own(80), own(200)
    rows = [
        (1, f"{own(9)} {passage}"), (2, f"{passage} {own(9)}"), (2, "short"), (2, unique), (3, None), (None, f"{own(5)} {passage}"),
        (None, unique + " more"), (None, own(60)), (4, f"{own(3)} {passage}"), (4, f"{own(3)} {passage}"),
    ]
    docs = spark.createDataFrame([(i, t, 7, 7, 7) for i, t in rows], "doc_id bigint, text string, words_removed int, cut int, key int")
    result = passages.remove_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "cut", "key", "words_removed"]

    def digests(text):
        return {passages._digest(text.encode()[a:b]) for a, b in passages.chunks((text or "").encode())}

    want = []
    for i, text in rows:
        earlier = [digests(t) for j, t in rows if t and j is not None and (i is None or j < i)]
        repeated = digests(text or "") & set().union(*earlier)
        new, removed = passages.without_repeats((text or "").encode(), repeated, passages.PASSAGE_WORDS)
        want.append((i, new if removed else text, removed))
    order = lambda row: tuple(map(str, row))
    found = [tuple(row) for row in result.select("doc_id", "text", "words_removed").collect()]
    assert sorted(found, key=order) == sorted(want, key=order)
    assert {(2, "short", 0), (2, unique, 0), (None, rows[7][1], 0)} <= {*found} and sum(n > 50 for _, _, n in found) == 5


def test_official_licence_notices(spark):
    gnu = "you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation{} of the License, or (at your option) any later version."
    texts = {
        gnu.format("General", ", either version 3"): "gpl,gpl-3.0", gnu.format("General", "; either version 2"): "gpl,gpl-2.0",
        gnu.format("Lesser General", "; either version 2.1"): "lgpl-2.1", gnu.format("Lesser General", ", either version 3"): "lgpl-3.0",
        gnu.format("Library General", "; either version 2"): "lgpl-2.0", gnu.format("Affero General", ", either version 3"): "agpl-3.0",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": "gpl,gpl-2.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "cc-by-nc-nd-3.0",
        "Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    }
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert by_id(licences.scan_licences(docs), "labels") == dict(enumerate(texts.values()))


def brute_force_labels(text: str, counts: dict[str, int]) -> set[str]:
    """Labels of all notices that fit somewhere, each tried at every stretch."""
    words = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())).split()
    found = set()
    for number, (label, notice, _) in enumerate(licences.NOTICES):
        wanted = [p[1:] for p in licences.postings(counts) if p[0] == number]
        for first in range(-len(notice.split()) - 8, len(words) + 8):
            if first % licences.SLACK:
                continue
            def there(token, place):
                parts = token.split()
                return any(words[i : i + len(parts)] == parts for i in range(max(0, first + place), first + place + 2 * licences.SLACK) if i < len(words))
            rare = [there(token, place) for token, place, key in wanted if not key]
            if sum(rare) >= licences.LEAST_SHARE * len(rare) and all(there(t, p) for t, p, key in wanted if key):
                found.add(label)
    return found


def test_changed_notices(spark):
    """Changed words don't hide a notice, another version or a missing key phrase does;
    and no row gets the labels of another with its id."""
    mit = "Permission is hereby granted, free of charge, to {} obtaining a copy of this {} and associated documentation files"
    gpl = "GNU General Public License as published by the Free Software Foundation; either {} of the License"
    texts = {
        mit.format("any person", "software"): "mit", mit.format("every single human being", "program"): "mit",
        mit.replace("hereby ", "").format("any person", "software"): "", gpl.format("version 3"): "gpl,gpl-3.0", gpl.format("edition 3"): "gpl",
        gpl.format("version 3").replace("Free Software", "well-known Free Software"): "gpl,gpl-3.0", "nothing here": "",
        "version 3 of the License is out. " + "word " * 40 + gpl.format("version 2"): "gpl,gpl-2.0",
        "Redistribution, and use in source and compiled forms, with or without any modification, are permitted provided that conditions are met": "bsd",
        # Ordinary texts, which make ordinary words common.
        **{f"{i} any person may deal in the house without restriction, to have this and that of a following": "" for i in range(20)},
    }
    docs = spark.createDataFrame([(None if i % 2 else 7, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    rows = licences.scan_licences(docs).collect()
    assert sorted((row.n_words, row.labels) for row in rows) == sorted((len(re.findall(r"[A-Za-z0-9]+", t)), labels) for t, labels in texts.items())
    vocabulary = {word for _, notice, _ in licences.NOTICES for word in notice.split()}
    held = [set(re.findall("[a-z0-9]+", t.lower())) & vocabulary for t in texts]
    counts = {word: n for word in vocabulary if (n := sum(word in own for own in held))}
    for text, labels in texts.items():
        assert brute_force_labels(text, counts) == {*filter(None, labels.split(","))} - {"gpl"}


def test_licences(spark):
    texts = {
        "Released under the MIT License.": (5, 1, 3, 3, "mit", "mit"),
        "cc by CC-BY; gnu  General\nPublic License": (8, 3, 0, 4, "cc-by,gpl", "cc-by,gpl"),
        "x\nThis work is licensed under the GNU General Public License, version 3.": (13, 1, 7, 7, "gpl", "gpl,gpl-3.0"),
        "Summit license and élicense": (4, 0, None, None, "", ""), "": (0, 0, None, None, "", ""), None: (0, 0, None, None, "", ""),
    }
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = licences.scan_licences(docs)
    rows = by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert [rows[i] for i in range(len(texts))] == [*texts.values()]
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    assert licences.scan_licences(docs.limit(0)).count() == 0
