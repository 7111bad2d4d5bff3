"""Pseudonyms of numbers and dates that are made up for the tests."""

import re
from datetime import date

import pytest

from tidemark.llm.pseudonyms import luhn, pseudonym, pseudonymize, replace

KEY = b"a key for tests"


@pytest.mark.parametrize("form", ["{1:02}/{0:02}/{2}", "{0:02}.{1:02}.{2}", "{2}-{1:02}-{0:02}", "{0}/{1}/{2}"])
def test_dates_of_a_form_stay_one_to_one(form):
    days = [date.fromordinal(date(1996, 1, 1).toordinal() + i) for i in range(2000)]
    texts = {form.format(d.day, d.month, d.year) for d in days} | {form.format(d.month, d.day, d.year) for d in days}
    new = {t: pseudonym("date", t, KEY) for t in texts}
    new = {t: n for t, n in new.items() if n is not None}
    assert len(set(new.values())) == len(new) > 1900
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in new.items())


@pytest.mark.parametrize("text", ["555 123 4567", "1-555-123-4567", "3782 822463 10005", "1/5/1990", "05-12-1990", "+44 20 7946 0958", "123-45-6789"])
def test_written_forms_are_found(text):
    new, found = replace(f"Call {text} now", KEY)
    assert found == 1 and text not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {text} now")


def test_numbers_that_map_to_themselves_or_to_cards_end(monkeypatch):
    from tidemark.llm import pseudonyms

    monkeypatch.setattr(pseudonyms, "permute", lambda value, size, *_: value)
    assert replace("id 123456789 end", KEY) == ("id 123456789 end", 1)
    monkeypatch.setattr(pseudonyms, "permute", lambda value, size, *_: (value + 1) % size)
    new, _ = replace("id 4111111111111112 end", KEY)
    assert not luhn(re.sub(r"\D", "", new))


def test_plain_numbers_and_empty_table_stay(spark):
    for text in ("in 1990 and 2001", "version 1.2.3", "31/31/1990 x", "99/99/9999", "3.14159", ""):
        assert replace(text, KEY) == (text, 0)
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string"), KEY).collect() == []
