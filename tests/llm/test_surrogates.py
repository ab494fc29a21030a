"""Which personal data are found, and what their surrogates keep."""

import re

from cardwatch.llm import surrogates

# Persons, numbers and addresses are made up for the test.
TEXTS = {
    "names": "Yusuf Demir, Wei Zhang and Ingrid Olsen met Dr. Olsen and Professor Kim.",
    "again": "Mrs Jones met Mr Jones. Jones left, and Prof. Dr. Brandt stayed.",
    "cue": "My name is Tarquin Oyelaran. Oyelaran is a long name.",
    "given": "James Miller and Mary Miller",
    "phone": "+33 1 23 45 67 89",
    "card": "4111 1111 1111 1111",
    "iban": "DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432",
    "social": "SSN 078-05-1120",
    "ipv6": "from 2a02:8108:46c0:1d4::17, at 12:30",
    "clean": "New York City has 3 airports. The ratio is 16:9, see std::vector and Section AB12.",
}


def replaced(spark, secret):
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS.values())], "doc_id long, text string, n_replaced int")
    got = surrogates.with_surrogates(rows, secret)
    assert got.columns == ["doc_id", "text", "n_replaced"]
    return dict(zip(TEXTS, [r.text for r in got.orderBy("doc_id").collect()]))


def luhn(number):
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def valid_account(number):
    flat = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in flat[4:] + flat[:4])) % 97 == 1


def test_personal_data_are_found_and_keep_their_form(spark):
    got = replaced(spark, "one key")
    for word in ("Yusuf", "Demir", "Wei", "Zhang", "Ingrid", "Olsen", "Kim"):
        assert word not in got["names"]
    name = re.match(r"Mrs (\w+) met Mr \1\. \1 left, and Prof\. Dr\. (\w+) stayed\.$", got["again"])
    assert name and name[1] != "Jones" and name[2] != "Brandt"
    assert "Tarquin" not in got["cue"] and "Oyelaran" not in got["cue"]
    assert re.match(r"\+33 \d( \d\d){4}$", got["phone"]) and got["phone"] != TEXTS["phone"]
    assert re.match(r"4\d{3}( \d{4}){3}$", got["card"]) and got["card"] != TEXTS["card"] and luhn(got["card"])
    old, new = TEXTS["iban"].split(" or "), got["iban"].split(" or ")
    for a, b in zip(old, new, strict=True):
        assert valid_account(a) and valid_account(b) and a != b and a[:2] == b[:2]
        assert re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b)
    assert re.match(r"SSN 9\d\d-\d\d-\d{4}$", got["social"])
    assert re.match(r"from 2001:db8(:[0-9a-f]{4}){6}, at 12:30$", got["ipv6"])
    assert got["clean"] == TEXTS["clean"]


def test_given_names_depend_on_the_key(spark):
    names = [surrogates.other_given_names(key) for key in ("a", "b", "c")]
    assert len({tuple(n.items()) for n in names}) == 3
    for n in names:
        assert set(n) == set(n.values()) and all(a != b for a, b in n.items())
    for group in surrogates.GIVEN:
        assert all(names[0][name] in group for name in group)
