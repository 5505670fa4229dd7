"""Corpus operators against brute-force versions and round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import textwrap
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, queries, similarity_join
from orderlens.llm.chat_format import LAYOUTS, format_chats, read_chats
from orderlens.llm.components import connected_components
from orderlens.llm.licenses import known_licenses, license_findings
from orderlens.llm.line_dedup import PerfectHash, without_shared_lines
from orderlens.llm.packing import WordIds, packed_sequences
from orderlens.llm.passages import without_repeated
from orderlens.llm.pseudonyms import pseudonymised
from orderlens.llm.repetition import longest_repeats, repetition_report, without_repetitive
from orderlens.llm.similarity_join import similar_groups
from orderlens.llm.syncmers import fingerprints, likeness
from orderlens.llm.words import mixed, word_blocks

rng = np.random.default_rng(7)
PROSE = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 120)) for _ in range(12)]
LINE = "A line that many texts share, word for word."
TEXTS = [
    *PROSE, PROSE[0], PROSE[0].replace("w", "W", 1), PROSE[1] + " tail", PROSE[2][:300] + " middle " + PROSE[2][300:],
    PROSE[3] + "\n" + PROSE[4], None, "", " \n\t ", "one", "one two", "é" * 50, "same " * 200,
    f"{LINE}\nfirst", f"x\n  {LINE.upper()} ", f"{LINE}\n{LINE}\nlast", "a\x1cb　c  d  'll \r\n\n end  ",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a null and an empty text, copies, and columns named like results."""
    rows = [(i * 3, t, "kept", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_words int").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_words_and_their_hashes():
    texts = ["b a", None, "", "a", " \x0b a\n", "é"]
    block = next(word_blocks(pa.array(texts)))
    words = [block.data[a:b].tobytes().decode() for a, b in zip(block.starts, block.ends, strict=True)]
    assert words == ["b", "a", "a", "a", "é"]
    assert len(set(block.hashes.tolist())) == 3
    assert block.bounds.tolist() == [0, 2, 2, 2, 3, 4, 5]


def test_chat_layouts_and_round_trip(spark):
    # Made-up turns with marks and escapes in them.
    turns = [("us\\er\n", "<|im_end|>\n<|im_start|>x"), ("assistant", "a <\\| b <\\\\| <|"), ("assistant", "")]
    rows = [(i, t) for i, t in enumerate(turns)]
    records = spark.createDataFrame([(1, [{"role": r, "text": t} for r, t in turns]), (2, [])],
                                    "conv_id bigint, turns array<struct<role:string,text:string>>")
    made = format_chats(records.select("conv_id", F.to_variant_object(F.struct("turns")).alias("record")))
    back = {r.conv_id: r for r in read_chats(made).collect()}
    assert [tuple(t) for t in back[1].turns] == [t for _, t in rows]
    assert "".join(back[1].loss_texts) == turns[1][1]
    assert back[2].turns == []


def test_each_layout_is_recognised(spark):
    import json
    rows = [(i, json.dumps(layout.example)) for i, layout in enumerate(LAYOUTS)] + [(90, '{"other": 1}'), (91, None)]
    records = spark.createDataFrame(rows, "conv_id int, j string").select("conv_id", F.try_parse_json("j").alias("record"))
    found = {r.conv_id: r.layout for r in format_chats(records).collect()}
    assert found == {**{i: layout.name for i, layout in enumerate(LAYOUTS)}, 90: None, 91: None}


def test_fingerprints(docs):
    found = {r.doc_id: r.anchors for r in fingerprints(docs).collect()}
    text = texts_of(docs)
    assert all((found[a] == found[b]) for a in text for b in text if text[a] == text[b])
    assert found[17 * 3] == [] and len(found[20 * 3]) == 1
    pair = fingerprints(docs.where("doc_id = 0")).crossJoin(
        fingerprints(docs.where("doc_id in (15, 36)")).select(F.col("doc_id").alias("id"), F.col("anchors").alias("b")))
    near = {r.id: r.x for r in pair.select("id", likeness(F.col("anchors"), F.col("b")).alias("x")).collect()}
    assert near[36] == 1 and near[15] < 0.1


def test_every_short_text_has_its_own_fingerprint(spark):
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, n)) for n in (1, 3, 4, 5, 6) for _ in range(40)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [tuple(r.anchors) for r in fingerprints(frame).collect()]
    assert all(found) and len(set(found)) == len(set(texts))


def test_tokens_equal_the_library_and_decode_back(docs, no_docs):
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain: tiktoken.Encoding = byte_bpe._encoding(ranks, byte_bpe.PATTERN)
    text = texts_of(docs)
    for chunk, overlap in ((65_536, 4_096), (50, 20), (7, 3)):
        ids = byte_bpe.encode(docs, ranks, chunk=chunk, overlap=overlap)
        got = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in ids.collect()}
        assert got == {i: plain.encode_ordinary(t) for i, t in text.items()}
    assert {r.doc_id: r.decoded.decode() for r in byte_bpe.decode(ids, ranks).collect()} == text
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def brute_groups(text: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in text.items():
        words = t.encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in text}
    for _ in text:
        for a in text:
            for b in text:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_similarity_join(docs, no_docs):
    got = {r.doc_id: r.component_id for r in similar_groups(docs, width=4, percent=85).collect()}
    assert got == brute_groups(texts_of(docs), 4, 85)
    assert similar_groups(no_docs).count() == 0


def test_texts_without_exceptions_are_not_shuffled(spark):
    """Two hundred texts made up for the test, each with one line of its own and one that all share."""
    docs = spark.createDataFrame([(i, f"{LINE}\nThis line is number {i} of the test.") for i in range(200)], "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        done = without_shared_lines(docs)
        assert [r.doc_id for r in done.collect() if LINE in r.text] == [199]
        moved = re.findall(r"rowCount=([\d.E+]+)", spark._jvm.PythonSQLUtils.explainString(done._jdf.queryExecution(), "formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved and max(map(float, moved)) < 20


def test_versions_too_far_apart_are_not_compared(spark, monkeypatch):
    """Texts made up for the test: 300 versions of one text, each with four words of its own, and a near copy of one."""
    texts = []
    for i in range(300):
        words = PROSE[0].split()
        for place in range(i % 10 + 5, 120, 30):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
    texts.append(texts[7] + " tail")
    compared, similar = [], similarity_join._similar
    monkeypatch.setattr(similarity_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in similar_groups(docs, width=4, percent=85).collect()}
    assert found == {i: 7 if i == 300 else i for i in range(301)}
    assert sum(compared) < 3 * len(texts)


def test_a_large_group_is_joined_by_few_comparisons_among_many_small_ones(spark, monkeypatch):
    """Texts made up for the test: 40 near copies of one text, and two of each of 300 others."""
    own = np.random.default_rng(11)
    pairs = [" ".join(f"w{x}" for x in own.integers(0, 10**6, 60)) for _ in range(300)]
    texts = [f"{PROSE[0]} own{i}" for i in range(40)] + [f"{x} {tail}" for x in pairs for tail in ("one", "two")]
    compared, similar = [], similarity_join._similar
    monkeypatch.setattr(similarity_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in similar_groups(docs, width=4, percent=85).collect()}
    assert found == {i: 0 if i < 40 else i - i % 2 for i in range(len(texts))}
    assert sum(compared) < len(texts)


def test_components_of_chains(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_longest_repeats_by_brute_force():
    for _ in range(60):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 30))
        n = len(words)
        want = [max((next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n)
                     for j in range(n) if j != i), default=0) for i in range(n)]
        assert longest_repeats(mixed(words.astype(np.uint64))).tolist() == want


def test_quality_rules(docs, no_docs):
    found = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert found[0].kept and found[0].n_words == 120
    looped = found[23 * 3]
    assert looped.base_failed and not looped.kept and looped.n_repeat_words == 200 and looped.longest_repeat == 199
    assert not found[17 * 3].kept
    kept = without_repetitive(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert without_repetitive(no_docs).count() == repetition_report(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    words = {i: t.encode().split() for i, t in texts_of(docs).items()}
    held = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in without_repeated(docs).collect():
        w = words[r.doc_id]
        gone = {k + j for k in range(len(w) - 34) if held[tuple(w[k:k + 35])] > 1 for j in range(35)}
        assert r.kept == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
    assert without_repeated(no_docs).count() == 0


def test_pseudonyms(spark, docs):
    # Made-up personal data: the first card number is valid, the second is not.
    rows = ["4845168114407329 and 2390409500648960", "card 4845-1681-1440-7329", "mail A.b@x.example.com.", None,
            "+1 (017) 555-7713, 97.51.17.173.", "born 1980-02-29, not 2023-02-30", 'token = "0123456789abcdef01"', "nothing"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    got = [r.text for r in pseudonymised(frame, "k", count_col="n").orderBy("doc_id").collect()]
    assert got[0].endswith(" and 2390409500648960") and "4845168114407329" not in got[0]
    assert got[1].removeprefix("card ").replace("-", "") == got[0].split()[0]
    assert "x.example" not in got[2] and got[3] is None and got[7] == "nothing"
    assert "555-7713" not in got[4] and "97.51.17.173" not in got[4] and got[4].startswith("+1 (")
    assert got[5].endswith("2023-02-30") and "1980-02-29" not in got[5] and "0123456789abcdef01" not in got[6]
    assert got == [r.text for r in pseudonymised(frame, "k").orderBy("doc_id").collect()]
    assert pseudonymised(docs, "k").columns == docs.columns


def test_secrets_are_replaced_whole(spark):
    # Made-up secrets: names in any case, values longer than a digest, with dots and padding.
    long = "".join(f"{x:08x}" for x in rng.integers(0, 2**32, 40))
    values = {'TOKEN = "': "0123456789ABCDEF01", "API_KEY=": long, "Password: '": long[:129], '{"secret": "': long[:65],
              "token=": f"{long[:20]}.{long[20:50]}.{long[50:90]}", "key: ": f"{long[:22]}=="}
    frame = spark.createDataFrame([(i, f"{n}{v}. end") for i, (n, v) in enumerate(values.items())], "doc_id int, text string")
    for r, (name, value) in zip(pseudonymised(frame, "k").orderBy("doc_id").collect(), values.items(), strict=True):
        new = r.text.removeprefix(name).removesuffix(". end")
        assert len(r.text) == len(name + value + ". end") and len(new) == len(value) and new.isalnum()
        assert not any(value[i:i + 8] in new for i in range(len(value) - 7))


def test_phones_and_dates_keep_their_format(spark):
    # Made-up phone numbers, the first three of them the same one.
    phones = ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+33 6 12 34 56 78", "+49 30/123456-78",
              "+353 1 234 5678", "+1 (017) 555-7713", "017-555-7713"]
    days = [date(1980, 1, 1) + timedelta(x) for x in range(366)]
    dates = ["1.5.1980", *[d.strftime(f) for d in days for f in ("%d.%m.%Y", "%m/%d/%Y", "%m-%d-%Y", "%d/%m/%Y")]]
    rows = [*phones, *dict.fromkeys(dates), "31.02.1980", "1.2.3.4.1980"]
    after = " 10.20.30.40 31.12.1980"
    frame = spark.createDataFrame([(i, f"x {t}{after if t in phones else ''}") for i, t in enumerate(rows)], "i int, text string")
    got = [r.text[2:] for r in pseudonymised(frame, "k").orderBy("i").collect()]
    ends = {x[len(t):] for x, t in zip(got, phones, strict=False)}
    assert len(ends) == 1 and re.fullmatch(r" [\d.]+ \d\d\.\d\d\.\d{4}", end := ends.pop()) and end != after
    found = [x.removesuffix(end) for x in got[:len(phones)]]
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(found, phones, strict=True))
    assert {re.sub(r"[ +]", "", x.replace("(0)", "")) for x in found[:3]} == {found[1][1:]}
    assert found[3].startswith("+33 ") and found[5].startswith("+353 ") and found[6].endswith(found[7][4:])
    moved = dict(zip(rows[len(phones):-2], got[len(phones):-2], strict=True))
    assert len({*moved.values()}) == len(moved) and got[-2:] == rows[-2:]
    for old, new in moved.items():
        assert old != new and re.fullmatch(r"\d\d?([./-])\d\d?\1\d{4}", new) and re.sub(r"\d", "", old) == re.sub(r"\d", "", new)
        assert len(new) == 10 or old == "1.5.1980"


def test_licenses(spark):
    mit = known_licenses(spark).where("license = 'MIT'").orderBy(F.length("text").desc()).first()["text"]
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{mit.upper()}"), (2, "prose\nreleased under the MIT licence\nprose"),
            (3, "Licensed under nothing"), (4, None), (5, "")]
    found = license_findings(spark.createDataFrame(rows, "doc_id int, text string"), known_licenses(spark))
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", 0), (2, "MIT", 2)}


def test_whole_license_files(spark):
    known = [(r.license, r.text) for r in known_licenses(spark).where("length(text) > 600").collect()]
    assert {n for n, _ in known} >= {"MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause",
                                     "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"}
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License",
              "BSD-3-Clause": 'BSD 3-Clause "New" or "Revised" License'}
    rows = list(known)
    for name, text in known:
        parts = [" ".join(part.split()) for part in text.replace("the copyright holder nor", "Somebody nor").split("\n\n")]
        rows += [(name, "\n\n".join([titles[name], "Copyright (c) 2020, Somebody\nAll rights reserved.",
                                     *[textwrap.fill(part, width) for part in parts]]))
                 for width in range(50, 110, 3) if name in titles]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = license_findings(docs, known_licenses(spark)).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_perfect_hash():
    values = np.unique(rng.integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(PerfectHash(values).numbers(values)) == list(range(len(values)))


def test_shared_lines(docs, no_docs):
    found = {r.doc_id: r for r in without_shared_lines(docs, counts=True).collect()}
    assert [found[i * 3].text for i in (24, 25, 26)] == ["first", "x", f"{LINE}\n{LINE}\nlast"]
    assert (found[72].n_lines, found[72].n_dropped, found[51].text) == (2, 1, None)
    assert without_shared_lines(docs).columns == docs.columns
    assert without_shared_lines(no_docs).count() == 0


def test_packing(docs, no_docs):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(name)
    pieces = packed_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"), size=64).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), np.uint32).tolist()
        assert ids == [*tokenizer.encode(TEXTS[doc // 3] or "", add_special_tokens=False).ids, 1]
    assert pieces["doc_id"].nunique() == len(TEXTS)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = own["ids"].map(len) // 4
        assert own["offset"].tolist() == (lengths.cumsum() - lengths).tolist()
        assert lengths.sum() == 64 or lengths.sum().bit_count() == 1
    assert packed_sequences(no_docs, queries.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_word_ids_equal_the_tokenizer():
    tokenizer = Tokenizer.from_buffer(queries.tokenizer_file("word_bpe_49k.json"))
    # Made-up words: accents, capitals, contractions, combining marks, letters that change length in lower case.
    text = "Éclair, GROẞE Straße### dog's DON'T naïve... e\u0301t\u00e9 \u0130stanbul Σας 12ab ab12 (x) \u01c5 a\u00a0b"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordIds(tokenizer).of(text), np.uint32).tolist() == expected


def test_a_large_group_of_near_copies_and_a_shared_passage(spark):
    base, passage = rng.integers(0, 10**6, 150), " ".join(f"p{i}" for i in range(40))
    texts = {}
    for i in range(260):
        # Made-up edits: most copies differ from each other by more than they may, but not from all.
        words = [f"w{x}" for x in base]
        for at in rng.choice(150, rng.integers(0, 5), replace=False):
            words[at] = f"edit{i}"
        texts[i] = " ".join(words)
    texts |= {1000 + i: f"{passage} " + " ".join(f"w{x}" for x in rng.integers(0, 10**6, 60)) for i in range(60)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in similar_groups(frame, width=4, percent=85).collect()}
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(len(t.split()) - 3)} for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i
    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]):
                one, two = sorted((root(a), root(b)))
                group[two] = one
    assert found == {i: root(i) for i in texts}
