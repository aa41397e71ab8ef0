"""Address, quality and licence rules against plain versions in Python."""

import re
import textwrap
from collections import Counter

import pytest

from loadsurge.llm import licences, quality, url_filters

# Texts made up for the test: repeated phrases, lines and symbols, odd white space, nothing at all.
TEXTS = [None, "", " \n\t ", "a b c a b c", "x y z w x y z", "one\ntwo\none\n\n \nétés\x0bfin", "$$ ## a|b <c>",
         "la la la la la", "a\xa0b c d a\xa0b c d", "w " * 3000]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measurements(spark):
    df = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    found = {r.doc_id: r for r in quality.ledger(df).collect()}
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), text


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_bits long")
    assert ledger.filter(quality.passes("base")).count() == 2
    cost = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in quality.ablation(ledger, "base").collect()}
    assert cost == {"few_words": (3, 2, 4), "repeated_phrases": (1, 0, 2)}


@pytest.mark.parametrize("url, expected", [
    (None, ("", "", None, "allow")),
    ("no address", ("", "", None, "allow")),
    ("http://A.Example.ORG/es/1?x", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12#y", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
    ("http://example.org", ("example.org", "", None, "allow")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("https://casino-win.b.com/fr/", ("casino-win.b.com", "/fr/", "com/fr/", "allow")),
    ("https://casino-win.b.com/en/", ("casino-win.b.com", "/en/", None, "block")),
    ("http://free-bets.example.net/x", ("free-bets.example.net", "/x", None, "block")),
    ("http://freebets.example.net/x", ("freebets.example.net", "/x", None, "block")),
    ("http://www.sportsbets.example.net/x", ("www.sportsbets.example.net", "/x", None, "block")),
])
def test_addresses(spark, url, expected):
    df = spark.createDataFrame([(url, "x")], "url string, rule string")
    r = url_filters.judge(df, url_filters.SITES + url_filters.UNWANTED).first()
    assert (r.host, r.path, r.rule, r.verdict) == expected


def test_licences(spark):
    known = licences.SENTENCES
    rows = [(1, "Intro.\nReleased under the  MIT license. More."), (2, None), (3, ""), (4, "Released under MIT."),
            (5, f"{known['mit-notice']} {known['mit-grant']}"), (6, f"A. {known['mit-grant']} B. {known['mit-notice']}")]
    found = licences.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.mention, r.sentence) for r in found} == {(1, "MIT", "reference", 1), (6, "MIT", "text", 1)}


def test_a_title_alone_is_no_licence_text(spark):
    known = licences.SENTENCES
    mpl = f'{known["mpl2-title"]}\n\n1. Definitions\n\n1.1. "Contributor"\n    means each individual or legal entity that creates, contributes to\n    the creation of, or owns Covered Software.'
    lgpl = "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\nPreamble\n\n" + textwrap.fill(known["gpl2-preamble"], 60)
    rows = [(1, f"Our files are under this licence:\n{known['mpl2-title']}\nSee there."), (2, mpl), (3, lgpl)]
    found = licences.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.mention) for r in found} == {
        (1, "MPL-2.0", "reference"), (2, "MPL-2.0", "reference"), (2, "MPL-2.0", "text"), (3, "LGPL-2.1", "reference"), (3, "LGPL-2.1", "text")}


def test_wrapped_licences(spark):
    known = licences.SENTENCES
    comment = lambda *names: "\n#\n".join(textwrap.fill(known[n], 72, initial_indent="# ", subsequent_indent="# ") for n in names)
    bsd = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]
    named = comment(*bsd).replace("the copyright holder", "Example Inc.")  # a holder made up for the test
    apache = comment("apache-notice", "apache-copy", "as-is").replace("License at", "License at\n#\n#    ").replace("http:", "https:")
    rows = [(1, "MIT License\n" + comment("mit-grant", "mit-notice")), (2, apache), (3, comment("gpl-free")), (4, named),
            (5, comment(*bsd[:3], bsd[4])), (6, comment("mpl2-notice")), (7, comment("gpl2-free")), (8, "Released under the MIT License and others.")]
    found = licences.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.mention, r.sentence) for r in found} == {
        (1, "MIT", "reference", 0), (1, "MIT", "text", 1), (2, "Apache-2.0", "notice", 0), (2, "Apache-2.0", "full notice", 0),
        (3, "GPL-3.0-or-later", "notice", 0), (4, "BSD-3-Clause", "text", 0), (5, "BSD-2-Clause", "text", 0),
        (6, "MPL-2.0", "notice", 0), (7, "GPL-2.0-or-later", "notice", 0)}
