"""SimHash groups, tokenizer alignment and conversation repair against brute-force versions.

Texts and chat turns are made up for the tests.
"""

import bisect
import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import alignment, language, secret_scan, simhash, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")
draw = random.Random(9)
WORDS = [f"word{k}" for k in range(60)] + ["été", "naïve", "東京", "I'll", "<|endoftext|>", "<s>", "a\x85b", "_▁_"]
BASE = [draw.choice(WORDS) for _ in range(300)]
TEXTS = [None, "", " \n", "one", "One\ttwo", " lead", "end ", "a" * 3000, " " * 700, "▁", "\x00", "x▁y", " ".join(BASE), " ".join(BASE).upper()]
for _ in range(40):
    words = list(BASE)
    for _ in range(draw.randrange(4)):
        words[draw.randrange(300)] = draw.choice(WORDS)
    TEXTS.append(draw.choice([" ", "\n", "  "]).join(words[: draw.choice([300, 300, 5])]))
SCHEMA = "doc_id long, text string, fingerprint int, block string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, rows without id, and columns whose names the operators use themselves."""
    rows = [(k, t, 1, "own") for k, t in enumerate(TEXTS)] + [(3, "one", 1, "own"), (None, "one", 1, "own"), (None, "alone here now", 1, "own")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [1000, 2])
def test_simhash_groups_equal_all_pairs(docs, crowded):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
    group = {p: {p} for _, p in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = lambda p: min((i for i, q in rows if i is not None and q in group[p]), default=None)
    got = simhash.simhash_duplicates(docs, crowded).withColumn("fingerprint", simhash.hex_text(F.col("fingerprint"))).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", least(p)) for i, p in rows)
    assert any(r.component_id != r.doc_id for r in got if r.doc_id is not None)


def test_pieces_of_a_text_have_the_hashes_of_the_whole(monkeypatch):
    text = "\n ".join(BASE)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint(text) == whole and simhash.fingerprint("  a   b ") == simhash.fingerprint("a b")


def test_some_mask_spares_any_bits_within_the_radius():
    masks = [simhash.cover(level) for level in range(3)]
    for _ in range(3000):
        bits = sum(1 << k for k in draw.sample(range(64), 3))
        assert all(any(m & bits == 0 for m in level) for level in masks)


def _tokens(folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment.byte_letters()
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()

    def encode(text):
        if not text:
            return None
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = [bytes(letters[c] for c in a.id_to_token(k)) for k in ids[0]], [piece(k) for k in ids[1]]
        return (ids, parts) if all(b"".join(x) == (" " + text).encode() for x in parts) else None

    return encode


def test_alignment_equals_common_ends_found_one_by_one(docs):
    folder = os.environ["TOKENIZER_DIR"]
    encode, want, counts = _tokens(folder), [], Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        found, groups = encode(text), []
        if found:
            ids, parts = found
            ends = [[*itertools.accumulate(map(len, x))] for x in parts]
            i = j = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                a, b = bisect.bisect(ends[0], end), bisect.bisect(ends[1], end)
                groups.append((ids[0][i:a], ids[1][j:b]))
                i, j = a, b
        links = [(a, b) for left, right in groups for a in left for b in right]
        counts.update(set(links))
        want.append((doc_id, groups, links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    text = lambda groups: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
    want = Counter(
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(x), sum(counts[p] == most[p[0]] for p in x), sum(counts[p] for p in x), text(g))
        for i, g, x in want
    )
    models = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert Counter(map(tuple, alignment.align_tokenizers(docs, *models).collect())) == want
    assert alignment.align_tokenizers(docs.limit(0), *models).count() == 0 == simhash.simhash_duplicates(docs.limit(0)).count()


FORM = re.compile(r"(s?(ua)+)?")
BEGINNING = re.compile(r"s?(ua)*u?")


def _cheapest(turns):
    """The best edits among all that could be any good: (cost, kinds, repaired turns)."""
    best, open_ = (3 * len(turns), "D" * len(turns), ()), [(0, "", 0, ())]
    while open_:
        cost, kinds, at, out = open_.pop()
        roles = "".join(x[:1] for x in out)
        if cost > best[0] or not BEGINNING.fullmatch(roles):
            continue
        if at == len(turns) and FORM.fullmatch(roles):
            best = min(best, (cost, kinds, out))
        open_ += [(cost + 2, kinds + "I", at, (*out, f"{role}:")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text, deleted, cut = turns[at]
            open_.append((cost + 3, kinds + "D", at + 1, out))
            if not deleted:
                open_.append((cost + cut, kinds + "K", at + 1, (*out, f"{role}:{text}")))
                open_ += [(cost + 2 + cut, kinds + "R", at + 1, (*out, f"{x}:{text}")) for x in ("user", "assistant")]
    return best


def test_repair_finds_the_cheapest_edits(spark):
    rows, want = [], {}
    for conv_id in range(300):
        seen, turns, faults, roles = set(), [], Counter(), []
        for turn in range(draw.randrange(1, 6)):
            role, text = draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["Fine.", "Well?", " \t", "cut off", f"No {turn}!", ""])
            rows.append((conv_id, 2 * turn, role, text, "own"))
            blank, again = not text.strip(), (role, text) in seen
            cut = not blank and not again and text[-1] not in ".!?"
            seen.add((role, text))
            faults.update(blank=blank, duplicate=again and not blank, truncated=cut)
            turns.append((role, text, blank or again, cut))
            roles.append(role[0])
        cost, kinds, out = _cheapest(turns)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
        want[conv_id] = (len(turns) - 1, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, kinds, digest)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated string").repartition(5)
    assert {r[0]: tuple(r[1:]) for r in turn_repair.conversation_report(table).collect()} == want
    edits = defaultdict(list)
    for r in turn_repair.repair_conversations(table).orderBy("conv_id", "place").collect():
        edits[r.conv_id].append(r)
    for conv_id, found in edits.items():
        text = "\n".join(f"{r.role}:{r.text}" for r in found if r.edit != "D")
        assert "".join(r.edit for r in found) == want[conv_id][6] and hashlib.sha256(text.encode()).hexdigest() == want[conv_id][7]
    assert turn_repair.conversation_report(table.limit(0)).count() == 0


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, "Hi."), (1, 4, "user", None), (1, 4, "user", "Yes."), (1, 4, "user", "Yes."), (1, 7, "assistant", "No."), (None, None, None, None)]
    found = turn_repair.conversation_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: tuple(r)[1:8] for r in found.collect()}
    assert got == {1: (2, 1, 1, 0, 3, 9, "DDKDK"), None: (0, 1, 0, 0, 0, 3, "D")}


def test_long_conversations_leave_memory_as_they_are_settled():
    done = []
    repair = turn_repair.Repair(done.append)
    waiting = 0
    for turn in range(20_000):
        repair.add(turn, draw.choice(["user", "assistant", "system"]), "x", draw.random() < 0.2, False)
        waiting = max(waiting, turn - len(done))
    assert waiting < 200
    # One role throughout stays open to the end, and takes no longer for it.
    repair = turn_repair.Repair(done.append)
    for turn in range(20_000):
        repair.add(turn, "user", "x", False, False)
    assert repair.finish() == 20_000


def test_keys_behind_long_headers_are_masked(spark):
    """The key and its header are made up."""
    body = "\n".join("Ab3/" * 16 for _ in range(5))
    text = f"before\n-----BEGIN RSA PRIVATE KEY-----\nComment: {'made up, ' * 600}\n\n{body}\nbehind it all"
    docs = spark.createDataFrame([(1, text, "own"), (2, None, "own")], "doc_id long, text string, kinds string")
    got = {r.doc_id: r for r in secret_scan.mask_secrets(docs).collect()}
    assert got[1].text == "before\n[SECRET]\nbehind it all" and got[1].kinds == "own" and got[2].text is None


def test_very_many_secrets_in_one_text(spark):
    """The keys are made up.  Characters beyond 16 bits and gaps of all sizes stand between them."""
    parts = [f"AKIA{k:016d}{'𝄞é ' * (k % 7)} {'x' * (2500 if k % 999 == 0 else 1)}" for k in range(100_000)]
    docs = spark.createDataFrame([(1, "".join(parts)), (2, "AKIA" + "0" * 16), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert got == {1: re.sub(r"AKIA\d{16}", "[SECRET]", "".join(parts)), 2: "[SECRET]", 3: ""}


def test_large_group_is_cut_by_totals_of_many_parts(spark, monkeypatch):
    from ledgerlens.llm import mixing

    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("abcd"), (F.col("id") % 9 + 1).cast("int")).alias("text"),
        F.when(F.col("id") < 2900, "hot").otherwise("small").alias("source"),
    )
    mix = lambda: {(r.doc_id, r.mix_copies) for r in mixing.mix_sources(docs, ["source"], {"source": mixing.EVEN}, max_epochs=3).collect()}
    whole = mix()
    monkeypatch.setattr(mixing, "ROWS_PER_SLOT", 2)
    monkeypatch.setattr(mixing, "BITS_AT_ONCE", 3)
    assert mix() == whole and 2000 < len(whole) < 3000


def test_pages_without_documents_and_with_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>Hello there", "xx", "yy")] * 2, "page_id long, url string, html string, lang string, host string")
    model = language.fit_text_model(docs)
    found = language.identify_language(pages, model)
    assert len(set(found.columns)) == len(found.columns)
    assert [(r.page_id, r.lang, r.host) for r in found.collect()] == [(1, "und", "a.example")] * 2
    assert language.identify_language(pages.limit(0), model).count() == 0
