"""Pseudonyms, quality, URL rules and fixity on rows built here; all personal data in them is made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re

from pyspark.sql import functions as F

from martstar.llm import fixity, link_trust, pseudonyms, quality


def luhn(number):
    digits = [int(d) for d in number][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_pseudonyms_keep_format_and_links(spark):
    made_up = ["4111 1111 1111 1111", "jo.doe7@mail.example.com", "+1 (555) 010-2030", "192.0.2.44", "2023-02-28", "31.12.1999"]
    texts = [f"First {v} then {v}, end" for v in made_up] + [made_up[0], "4111 1111 1111 1112 and 2023-02-31 and 300.1.2.3", "plain", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "a@b.com", "x")],
                                 "doc_id long, text string, n_values string")
    rows = pseudonyms.pseudonymise(docs, "key").collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: r for r in rows}
    for i, value in enumerate(made_up):
        first, second = re.fullmatch(r"First (.*) then (.*), end", got[i].text).groups()
        assert first == second != value and got[i].n_values == 2
        assert re.sub("[0-9]", "0", first) == re.sub("[0-9]", "0", value) or "@" in value or value[:3] == "192"
    card = got[0].text[6:25]
    assert luhn(card.replace(" ", "")) and got[6].text == card
    assert got[7].text == texts[7] and [got[i].text for i in (8, 9, 10)] == ["plain", "", None]
    other = pseudonyms.pseudonymise(docs, "another key").collect()
    assert {r.doc_id: r for r in other}[0].text != got[0].text
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_card_numbers_next_to_other_numbers(spark):
    """All numbers are made up."""
    one, two, short = "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"
    cases = [(f"{one} 12/26", [one]), (f"{two} 123", [two]), (f"Order 12 {two}", [two]), (f"{one} 123", [one]), (f"2024 {one} 2026", [one]),
             (f"7 {short} 1234", [short]), (f"{one} 5500-0000-0000-0004", [one, "5500-0000-0000-0004"]), ("41 11 11 11 11 11 11 11", ["41 11 11 11 11 11 11 11"])]
    docs = spark.createDataFrame(list(enumerate(t for t, _ in cases)), "doc_id long, text string")
    for row in pseudonyms.pseudonymise(docs, "key").collect():
        text, cards = cases[row.doc_id]
        pattern = re.escape(text)
        for card in cards:
            pattern = pattern.replace(re.escape(card), "(" + re.sub("[0-9]", "[0-9]", re.escape(card)) + ")")
        moved = re.fullmatch(pattern, row.text).groups()
        assert row.n_values == len(cards) and all(m != c and luhn(re.sub("[^0-9]", "", m)) for m, c in zip(moved, cards, strict=True))


def test_phone_numbers_and_ibans_in_usual_forms(spark):
    """All numbers are made up."""
    phones = ["+1 555-010-2030", "(555) 010-2030", "+49 30 1234567", "+15550102030", "0049 (0)30/1234567", "555-010-2030", "030 1234567",
              "01 23 45 67 89", "+44 20 7946 0958", "+1 (555) 010-2030"]
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]
    untouched = ["DE88 3704 0044 0532 0130 00", "on 2023-02-31 at 10:30:00", "3.0123456789", "1,000,000 of 25 000 000", "version 1.2.10"]
    texts = [f"Call {v}, now" for v in phones + ibans + untouched] + ["030 1234567 4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in sorted(pseudonyms.pseudonymise(docs, "key").collect())]
    shape = lambda text: re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text))
    assert [shape(t) for t in got] == [shape(t) for t in texts]
    moved = [t[5:-5] for t in got[:-1]]
    assert not set(moved[:len(phones + ibans)]) & set(phones + ibans) and moved[-len(untouched):] == untouched
    assert moved[0][:3] == moved[3][:2] + " " and moved[2][:4] == "+49 "
    for iban in moved[len(phones):len(phones + ibans)]:
        plain = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert moved[len(phones) + 1] == moved[len(phones) + 3].replace(" ", "")
    assert "030 1234567" not in got[-1] and "4111 1111" not in got[-1] and luhn(got[-1][12:].replace(" ", ""))


def test_dates_secrets_and_addresses_in_usual_forms(spark):
    """All values are made up. One date in several notations stays one date."""
    dates = {"%Y-%m-%d": "1985-03-04", "%Y/%m/%d": "1985/03/04", "%d.%m.%Y": "04.03.1985", "%m/%d/%Y": "3/4/1985", "%d %B %Y": "4 March 1985",
             "%B %d, %Y": "March 4, 1985", "%d %b %Y": "4 Mar 1985", "%Y-%m-%dT10:00:00": "1985-03-04T10:00:00"}
    others = ["123-45-6789", "1899-12-31", "28/02/1985", "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4", "o'neil@example.com", "jörg@example.com"]
    secrets = ["password: hunter2", "Token: Xy12ab", "password=a1b2c3", '"api_key": "zz99yy"']
    untouched = ["171-9198151-1101146", "10:30:00", "12 of 1985", "std::cout", "tokens in 3/4 of 123-45-67890", "000-12-3456", "31/02/1985", "5 men", "ratio: 3"]
    texts = [f"See {v}, now" for v in [*dates.values(), *others, *secrets, *untouched]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text[4:-5] for r in sorted(pseudonyms.pseudonymise(docs, "key").collect())]
    days = {dt.datetime.strptime(text, form).date() for text, form in zip(got, dates)}
    assert len(days) == 1 and days != {dt.date(1985, 3, 4)}
    moved = dict(zip(others + secrets, got[len(dates):]))
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", moved[others[0]]) and re.fullmatch(r"1[78]\d\d-\d\d-\d\d", moved[others[1]])
    assert all(new != old for old, new in moved.items()) and all(ipaddress.ip_address(moved[a]) for a in others[3:5])
    assert re.fullmatch(r"[a-z]'[a-z]{4}@[a-z]{7}\.com", moved[others[5]]) and re.fullmatch(r"[a-z][à-ö][a-z]{2}@[a-z]{7}\.com", moved[others[6]])
    assert all(moved[s].startswith(s[:9 if "word" in s else 5]) for s in secrets)
    assert got[-len(untouched):] == untouched


def test_feistel_is_a_permutation(spark):
    sizes = F.array(*[F.lit(s).cast("long") for s in (7, 10, 11)])
    symbols = F.array(F.floor(F.col("id") / 110), F.floor(F.col("id") / 11) % 10, F.col("id") % 11)
    moved = [tuple(r[0]) for r in spark.range(770).select(pseudonyms.feistel(symbols, sizes, "key")).collect()]
    assert len(set(moved)) == 770 and all(0 <= v < s for m in moved for v, s in zip(m, (7, 10, 11)))


def test_quality_on_held_out_documents(spark):
    rows = [(i, f"{'fine' if i % 3 else 'awful'} text number {i} with word{i % 50}", f"host{i % 7}", None if i % 5 else "en", "x") for i in range(600)]
    rows += [(1000, None, None, None, "x"), (1001, "", "host1", "en", "x"), (5, rows[5][1], "host5", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, host string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    model = quality.fit_classifier(docs, labels, "doc_id", "text", "quality = 1")
    got = quality.score(docs, model, F.col("source"), F.col("lang")).collect()
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id % 3 > 0) for r in got if r.doc_id < 600)
    assert quality.score(docs.limit(0), model, F.col("source"), F.col("lang")).count() == 0


def test_small_sites_shrink_to_the_prior(spark):
    groups = spark.createDataFrame([("big", 1000, 900.0), ("bad", 1000, 100.0), ("one", 1, 0.0), ("few", 10, 0.0)], "host string, n long, total double")
    got = {r.host: r.posterior for r in quality._shrunk(groups, ["host"], F.lit(0.5)).collect()}
    assert got["big"] > 0.89 and got["bad"] < 0.11 and got["few"] < got["one"] < 0.5


def test_url_rules_and_trust(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "bad.com/": "block"}
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [(1, "http://WWW.example.org/es/1?q", link("good.net")), (2, "https://example.org/en", link("good.net")), (3, "http://org", None),
            (4, "http://bad.com/a#b", None), (5, "http://farm.net/a?b", link("bad.com", "sub.bad.com")), (6, "http://good.net", link("bad.com")),
            (7, None, "x"), (8, "no url", ""), (9, "http://notbad.com/a/b;c?d", ""), (9, "http://notbad.com/a/b;c?d", ""),
            *((i, f"http://a{i}.org/", link("good.net")) for i in range(20, 30))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = link_trust.judge(pages, rules).collect()
    assert len(got) == len(rows)
    found = {r.page_id: tuple(r)[1:] for r in got}
    assert {k: found[k] for k in range(1, 10)} == {
        1: ("www.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
        3: ("org", "", None, "allow"), 4: ("bad.com", "/a", "bad.com/", "block"), 5: ("farm.net", "/a", None, "block"),
        6: ("good.net", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notbad.com", "/a/b;c", None, "allow")}
    assert link_trust.judge(pages.limit(0), rules).count() == 0


def test_audit_finds_each_damaged_record(spark, monkeypatch):
    monkeypatch.setattr(fixity, "LEAF_BYTES", 1000)
    pages = spark.createDataFrame([(i, f"http://a/{i}", "made-up body " * (i % 40)) for i in range(400)] + [(400, None, None)], "page_id long, url string, html string")
    texts = {hashlib.sha256(r.record.encode()).hexdigest(): r.record for r in fixity.archived(pages).collect()}
    rows = sorted((r.archive, r.offset, texts[r.hash]) for r in fixity.indexed(fixity.archived(pages)).collect())
    records = spark.createDataFrame(rows, "archive string, offset long, record string")
    assert [r[1] for r in rows] == [sum(len(x[2]) for x in rows[:i]) for i in range(len(rows))]
    damaged = list(rows)
    damaged[7] = (*rows[7][:2], "deliberately corrupted")
    damaged[300] = (rows[300][0], rows[300][1] + 5, rows[300][2])
    replica = spark.createDataFrame(damaged[:-1], "archive string, offset long, record string")
    found = {(r.offset, r.problem) for r in fixity.audit(records, replica).collect()}
    assert found == {(rows[7][1], "changed"), (rows[300][1], "missing"), (rows[300][1] + 5, "extra"), (rows[-1][1], "missing")}
    assert fixity.audit(records, records).count() == 0 and fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_pages_without_an_own_id_make_one_record_each(spark):
    pages = spark.createDataFrame([(i, f"http://a/{n}", "made-up body") for n, i in enumerate([None, None, 5, 5, 5, 6])], "page_id long, url string, html string")
    places = {}
    sizes = {hashlib.sha256(r.record.encode()).hexdigest(): len(r.record) for r in fixity.archived(pages).collect()}
    for row in fixity.indexed(fixity.archived(pages)).collect():
        places.setdefault(row.archive, []).append((row.offset, sizes[row.hash]))
    assert sum(map(len, places.values())) == 6
    for own in map(sorted, places.values()):
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
