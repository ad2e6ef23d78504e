"""Corpus operators against brute-force versions on small rows; all texts are made up."""

import hashlib
import json
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import decontamination, fingerprints, languages, licenses, line_dedup, main_text
from tillroll.llm import packing, simhash, url_filters

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line int, cell int, anchor string"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Originals, copies, edited copies, shared passages, and odd texts."""
    rng = random.Random(3)
    passage = words(rng, 60)
    found = {i: "\n".join(words(rng, 25) for _ in range(4)) for i in range(40)}
    for i in range(40, 60):
        found[i] = found[i - 40]
    for i in range(60, 80):
        changed = found[i - 60].split(" ")
        changed[rng.randrange(len(changed))] = "edited"
        found[i] = " ".join(changed)
    for i in range(80, 90):
        found[i] = words(rng, 30) + "\n" + passage + "\n" + words(rng, 30)
    found |= {90: None, 91: "", 92: "!?", 93: "a", 94: "Éa ß", 95: "x" * 20_000, 96: words(rng, 9000), 97: "", 98: " \n\n "}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use within."""
    rows = [(i, text, None, "s", 0, 1, 2, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines_equal_all_pairs_of_lines(docs, no_docs, texts):
    got = {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs).collect()}
    want, earlier = set(), []
    for doc_id, text in sorted(texts.items()):
        for number, line in enumerate((text or "").split("\n")):
            split = set(line.lower().split())
            if split and any(len(split & other) >= 0.8 * len(split | other) for other in earlier):
                want.add((doc_id, number))
            if split:
                earlier.append(split)
    assert got == want and want
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_short_lines_that_repeat_are_removed_and_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\na b"), (2, "one\n\nall  rights RESERVED.\nrights reserved."),
                                  (3, "one\na b c\n \na b")], "doc_id long, text string")
    got = {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 2), (3, 0), (3, 3)}


def test_edited_lines_match_from_nine_words_on(spark):
    """Lines of few different words, edited in every way that still matches and in ways that do not."""
    rng = random.Random(11)
    lines = []
    for _ in range(250):
        line = rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randrange(1, 16))
        lines.append(line)
        for _ in range(rng.randrange(3)):
            edited = [word for word in line if rng.random() > 0.1] + rng.sample("ABCDEF0123", rng.randrange(3))
            rng.shuffle(edited)
            lines.append(edited)
    rng.shuffle(lines)
    rows = [(i, "\n".join(" ".join(line) for line in lines[i:i + 5])) for i in range(0, len(lines), 5)]
    got = {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{word.lower() for word in line} for line in lines]
    want = {(i // 5 * 5, i % 5) for i, one in enumerate(sets) if one and any(
        len(one & other) >= 0.8 * len(one | other) - 1e-9 for other in sets[:i] if other)}
    assert got == want and len(want) > 50


def test_lines_that_differ_in_numbers_stay(spark):
    # These numbers once had equal short hashes.
    rows = [(1, "Item 530616037313 sold"), (2, "Item 78277255996 sold")]
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_keys_are_shared_whatever_the_size_of_a_chunk(monkeypatch):
    rng = np.random.default_rng(4)
    rows = np.stack((rng.integers(0, 300, 2000), rng.integers(0, 6, 2000), np.arange(2000)))
    several = {key for key in set(rows[0].tolist()) if len(set(rows[1, rows[0] == key].tolist())) > 1}
    for chunk in (10, 300, 5000):
        monkeypatch.setattr(line_dedup, "CHUNK_KEYS", chunk)
        batches = (pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, i:i + 50]], ["key", "digest", "at"]) for i in range(0, 2000, 50))
        got = {tuple(r.values())[:2] for batch in line_dedup.shared_keys(batches) for r in batch.to_pylist()}
        assert got == {(k, d) for k, d, _ in rows.T.tolist() if k in several}


def test_lines_of_one_key_match_whatever_a_task_holds(spark, monkeypatch):
    """Templated lines, more than a task compares at once, in many small parts and blocks."""
    for name, value in (("GROUP_ROWS", 8), ("PART_KEYS", 50), ("BLOCK_LINES", 16), ("CHUNK_KEYS", 64), ("MOST_SLOTS", 64)):
        monkeypatch.setattr(line_dedup, name, value)
    common = "red green blue white black grey pink brown".split()
    lines = [" ".join([*common, f"n{i}"] if i % 3 else [*common[:4], *(f"n{i}x{j}" for j in range(5))]) for i in range(90)] * 2
    rows = [(i, "\n".join(lines[i:i + 4])) for i in range(0, len(lines), 4)]
    got = [tuple(r) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == [(i // 4 * 4, i % 4) for i in range(2, 180) if i >= 90 or i % 3]


def test_few_bytes_go_through_the_shuffle_for_each_key_of_a_line(spark):
    """All keys of many lines are dealt out in a few packed rows."""
    rows = [(i, "\n".join(" ".join(f"w{i}x{j}x{k}" for k in range(20)) for j in range(10))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    parts = line_dedup._parts(docs, line_dedup.word_counts(docs), 0.8).collect()
    assert len(parts) == 2 and sum(len(r["rows"]) for r in parts) <= 500 * (9 * 22 + 64)


def test_near_duplicates_equal_all_pairs_of_fingerprints(docs, no_docs, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.simhash(text) & (1 << 64) - 1 for i, text in texts.items()}
    component = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for one in texts:
            low = min(component[other] for other in texts if (prints[one] ^ prints[other]).bit_count() <= 4)
            changed |= low != component[one]
            component[one] = low
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(int(r["fingerprint"], 16) == prints[i] and len(r["fingerprint"]) == 16 for i, r in got.items())
    assert got[90]["component_id"] == got[91]["component_id"] == 90
    assert simhash.near_duplicates(no_docs).count() == 0


def test_groups_over_the_limit_of_a_task_stay_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rows = [(i, (1 << 40) + (i << 2)) for i in range(64)]
    linked = simhash.connected_components(simhash.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint long")))
    assert {tuple(r) for r in linked.collect()} == {(i, 0) for i in range(64)}


def test_packing_places_every_token_once(spark, docs, no_docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, file).collect()
    tokenizer = Tokenizer.from_file(file)
    lengths = {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in texts.items()}
    ends, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == ends.get(row["doc_id"], 0)
        assert row["length"] == 2048 or row["piece"] == 0
        ends[row["doc_id"]] = row["start"] + row["length"]
    assert ends == lengths
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= 1.02 * sum(lengths.values()) / 2048 + 1
    assert packing.pack_documents(no_docs, file).count() == 0


def test_token_ids_equal_those_of_the_tokenizer(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, tokenizer = packing.TokenIds(file), Tokenizer.from_file(file)
    for text in [*filter(None, texts.values()), " ", "a ", " a  b", "a\n b \nc", "it's\t b's", "é ü  ß\u00a0x", "日本 語"]:
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_added_tokens_have_their_own_ids(tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    first = content["added_tokens"][0]
    content["added_tokens"] += [first | {"id": 50257, "content": "<|endoftext|>>"}, first | {"id": 50258, "content": "<pad>"}]
    (tmp_path / "more.json").write_text(json.dumps(content), encoding="utf-8")
    for path in (file.name, str(tmp_path / "more.json")):
        ids, tokenizer = packing.TokenIds(path), Tokenizer.from_file(path)
        for text in ["<|endoftext|>", "a b<|endoftext|> c  <|endoftext|><|endoftext|>>\n d ", "a <pad> b <|endoftext| > <|ENDOFTEXT|>"]:
            assert np.frombuffer(ids.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_learn_families_and_members(spark, no_docs):
    rng = random.Random(5)
    syllables = {"en": ["th", "ing", "ed", "wh"], "de": ["sch", "ung", "pf", "ge"], "fr": ["eau", "oi", "que"], "es": ["ción", "os", "ñ"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(1, 30))), lang)
            for i, lang in enumerate(list(syllables) * 60)] + [(900, None, "en"), (901, "12 !?", None), (902, "", "fr")]
    got = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows}
    held_out = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out) > 0
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in got if r["doc_id"] >= 900)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert languages.identify_languages(no_docs).count() == 0


def test_url_rules_equal_a_check_of_every_rule(spark):
    hosts = ["example.net", "blog.Example.net", "notexample.net", "net", "example.com", "a.b.example.com", "x.org", "xorg", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?x=/de/", "/de/a#b", "/fr/", "/enx")] + [None, "", "mail", "a://"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = url_filters.judge_urls(pages, url_filters.rule_table(spark)).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        rest = (urls[row["page_id"]] or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in url_filters.DEFAULT_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(row)[1:] == (host, path, rule, verdict)


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this page</div><article><h1>A  title</h1><p>First &amp;amp; <b>bold</b>
text<br>next</p><ul><li>One</li></ul><div class="ad">Buy this now</div><p>Last.</p></article>
<section id="comments"><p>Reader says a lot of words about this article here</p></section><footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "a < b <i", "x")],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages, main_text.learn_tag_costs(pages)).collect()}
    assert got[1]["text"] == "A title\nFirst &amp; bold text next\nOne\nLast."
    assert (got[2]["text"], got[3]["text"], got[4]["text"]) == ("", "", "a < b <i")
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">Other words</div></div>',
    '<div class="has-sidebar"><article>{}</article></div>',
    '<main><div class="has-sidebar"><article>{}</article></div></main>',
    '<form id="aspnetForm"><nav>Home</nav><article>{}</article></form>',
    '<form id="aspnetForm"><nav>Home</nav><div>{}</div></form>',
    '<article>{}<div class="related"><article>Another story</article></div></article>',
    '<article>{}</article><aside><article>Another story</article></aside>',
    '<div>{}</div><form>Your name</form>',
])
def test_main_text_is_found_in_wrappers_but_not_in_asides(page):
    text = "The words of this story are " + "many " * 60 + "indeed"
    assert main_text.main_text(f"<html><body>{page.format(f'<p>{text}</p>')}</body></html>", main_text.tag_costs({})) == text


@pytest.mark.parametrize("unit", [
    "<a", "<a b=\"", "<a b=\">", "<a b='>x", "<!--", "<![CDATA[", "<form>a", "<form></form>", "<svg>x", "<script>", "</b><div>",
    "<", "<p class=", "<select>a</select>", "<div>", "</p>", "<a <b>", "&", "<!", "<form a='", "<title/>",
])
def test_any_page_takes_time_in_proportion_to_its_length(unit):
    """Malformed on purpose."""
    started = time.process_time()
    main_text.main_text(unit * (1_000_000 // len(unit)), main_text.tag_costs({}))
    assert time.process_time() - started < 5


@pytest.mark.parametrize("before", [
    "<svg>", "<object data=x>", "<noscript>", "<template>", "<select>", "<iframe>", "<!-- ", "<![CDATA[ >", "<p title=\"x>", "<div><b>",
])
def test_text_after_what_is_not_closed_stays(before):
    """Malformed on purpose."""
    assert main_text.main_text(f"<p>One two</p>{before}<p>three {'more ' * 9}four</p>", {}).endswith("more four")


def test_content_that_is_no_text_goes():
    page = "One <script>if (a < b) '</p>'</script ><STYLE>p > a {}</style>two<!-- <p>no</p> --> <svg><text>no</text></svg>three<svg/> four"
    assert main_text.main_text(page, {}) == "One two three four"


def test_licenses_match_in_canonical_form_only_as_a_whole(spark):
    text = "Copyright (c) 2020 Someone\n\nRELEASED under the MIT Licence"
    docs = spark.createDataFrame([(1, text), (2, "A text.\nLicensed under CC BY-NC 4.0."), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["CC-BY-NC-4.0"]), 3: (None, []), 4: (None, [])}


def test_whole_texts_of_common_licenses_are_known(spark):
    names = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    rows = []
    for i, name in enumerate(names):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            rows.append((i, "Copyright 2021 Someone\n" + file.read().replace("\n", "\r\n")))
    rows += [(10, "# SPDX-License-Identifier: BSD-2-Clause\ncode"), (11, "Distributed under the Mozilla Public License 2.0"),
             (12, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    known = licenses.known_licenses(spark)
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [got[i]["license"] for i in range(len(names))] == names
    assert [got[i]["notices"] for i in (10, 11, 12)] == [["BSD-2-Clause"], ["MPL-2.0"], ["CC-BY-SA-4.0"]]


def test_leaks_are_found_copied_and_edited_but_not_in_clean_texts(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 40)) for i in range(20)] + [(20, None), (21, ""), (3, "w1")]
    edited = items[1][1].split()
    edited[7], edited[20:21] = "changed", []
    docs = [(0, words(rng, 80) + " " + items[0][1].upper() + " " + words(rng, 50)), (1, " ".join(edited)), (4, None), (5, "")]
    docs += [(i, words(rng, 100)) for i in range(10, 40)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r["doc_id"], r["item_id"]): r for r in got.collect()}
    assert set(rows) == {(0, 0), (1, 1)}
    assert (rows[0, 0]["score"], rows[0, 0]["first_word"], rows[0, 0]["last_word"]) == (1.0, 80, 119)


def test_many_edited_copies_of_an_item_are_all_found(spark):
    rng = random.Random(10)
    item = words(rng, 40)
    split = item.split()
    edited = " ".join([*split[:20], "changed", *split[21:]])
    docs = [(0, item)] + [(i, f"{words(rng, 30)} {edited} {words(rng, 30)}") for i in range(1, 61)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r["doc_id"] for r in got.collect()} == set(range(61))


@pytest.mark.parametrize("inserted, score", [(20, 0.75), (32, 0.6)])
def test_an_item_with_words_inserted_is_aligned_as_a_whole(inserted, score):
    rng = random.Random(11)
    split = words(rng, 40).split()
    text = " ".join(["before"] * 30 + split[:20] + ["inserted"] * inserted + split[20:] + ["after"] * 30)
    found = list(decontamination.Seeds([(7, " ".join(split))]).matches(text))
    assert found == [(7, score, 30, 30 + 40 + inserted - 1)]


def test_items_shorter_than_a_seed_are_found():
    seeds = decontamination.Seeds([(n, " ".join(f"s{n}x{i}" for i in range(n))) for n in range(6)])
    for n in range(1, 6):
        item = " ".join(f"s{n}x{i}" for i in range(n))
        assert list(seeds.matches(item)) == [(n, 1.0, 0, n - 1)]
        assert list(seeds.matches(f"a {item} b")) == [(n, 1.0, 1, n)]
    assert not list(seeds.matches("s4x0 s4x1 s4x3")) and not list(seeds.matches(None))


def test_fingerprints_follow_shared_text(texts):
    own = texts[96]
    half = own[:len(own) // 2] + words(random.Random(8), 4500)
    same, changed, other, empty, short = fingerprints.fingerprints([own, half, texts[0], None, "a"])
    assert fingerprints.fingerprints([own]) == [same] and empty == ""
    assert fingerprints.likeness(same, same) == 1 == fingerprints.likeness(empty, empty)
    assert 0.3 < fingerprints.likeness(same, changed) < 0.7
    assert fingerprints.likeness(same, other) < 0.1 and fingerprints.likeness(same, empty) == 0 < len(short)
