"""Replace personal numbers and dates in texts by others of the same format, linked across documents.

A keyed Feistel network permutes the values of each format: payment card numbers that pass their check digit, phone
numbers, IP addresses and calendar dates. Equal values get equal pseudonyms, different values different ones, and who
holds the key can undo it. Mail addresses, which have no fixed number of values, get a keyed name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from screenlake.llm.mixing import once

ROUNDS = 8
MAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:1[89]|2[01])[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
#: All groups of digits in a row that could hold a card number, up to the next value of another kind.
CARD = (r"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])"
        rf"(?:[ -](?!{MAIL}|{ADDRESS}|{DATE})[0-9]++(?![A-Za-z]))*+")
#: From each group on, as many groups as a card number can have. Those of card numbers have three digits or more.
GROUPS = r"(?:^|[ -])(?=([0-9]++(?:[ -][0-9]++){0,5}))"
ANY = "|".join((MAIL, PHONE, ADDRESS, DATE, CARD))
#: Dates from 1800 to 2199: the 400 years after which the calendar repeats have 189 * 773 days.
FIRST_DAY, DAY_HALVES = "1800-01-01", (189, 773)


def keyed(key: str, *values: Column) -> Column:
    """A number of 60 bits that only the key and the values tell."""
    return F.conv(F.substr(F.sha2(F.concat_ws("/", F.lit(key), *(v.cast("string") for v in values), F.lit(key)), 256), F.lit(1), F.lit(15)), 16, 10).cast("long")


def permuted(value: Column, halves: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A keyed permutation of 0 .. a * b - 1 for halves (a, b): each round adds a keyed number of one half to the other."""
    a, b = (F.lit(half).cast("long") if isinstance(half, int) else half for half in halves)
    pair = lambda left, right: F.struct(left.alias("left"), right.alias("right"))

    def mix(at: Column, step: Column) -> Column:
        left = F.pmod(at["left"] + F.pmod(keyed(key, F.lit(kind), step, at["right"]), a), a)
        return once(left, lambda left: pair(left, F.pmod(at["right"] + F.pmod(keyed(key, F.lit(kind), step, left, F.lit("r")), b), b)))

    start = pair(F.floor(value / b).cast("long"), F.pmod(value, b).cast("long"))
    return F.aggregate(F.array(*(F.lit(k) for k in range(ROUNDS // 2))), start, mix, lambda at: at["left"] * b + at["right"])


def digits_permuted(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits, permuted among those of its length."""
    size = F.length(digits)
    half = lambda n: F.pow(F.lit(10.0), n).cast("long")
    moved = permuted(digits.cast("long"), (half(F.floor(size / 2)), half(size - F.floor(size / 2))), key, kind)
    return F.lpad(moved.cast("string"), size, "0")


def refilled(found: Column, digits: Column) -> Column:
    """The found text with its digits replaced in turn."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def add(at: Column, letter: Column) -> Column:
        is_digit = letter.between("0", "9")
        return F.struct(F.concat(at["out"], F.when(is_digit, F.substr(digits, at["next"], F.lit(1))).otherwise(letter)).alias("out"),
                        F.when(is_digit, at["next"] + 1).otherwise(at["next"]).alias("next"))

    return F.aggregate(F.split(found, ""), start, add, lambda at: at["out"])


def card_pseudonym(found: Column, key: str) -> Column:
    """A card number's pseudonym, with the same separators and a valid check digit."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = digits_permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = once(body, lambda body: F.concat(body, F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
                                                                 lambda d: F.call_function("luhn_check", F.concat(body, d))), F.lit(0))))
    return refilled(found, card)


def is_card(found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def cards_replaced(found: Column, key: str) -> Column:
    """Groups of digits with pseudonyms for the card numbers among them.

    The whole run counts first. Otherwise a card number is the longest valid run of groups of three digits or more;
    shorter groups are left out, since almost every list of small numbers would hold a valid run.
    """
    def longest(groups: Column) -> Column:
        runs = F.array(*(F.regexp_extract(groups, rf"^([0-9]{{3,}}+(?:[ -][0-9]{{3,}}+){{{more}}})", 1) for more in range(6)))
        return F.coalesce(F.try_element_at(F.filter(runs, is_card), F.lit(-1)), F.lit(""))

    def free(best: Column) -> Column:
        """The runs that no longer one overlaps from behind."""
        size = lambda run: F.length(F.regexp_replace(run, "[^0-9]", ""))
        return F.transform(best, lambda run, at: F.when(F.exists(F.slice(best, at + 2, F.greatest(F.size(F.split(run, "[ -]")) - 1, F.lit(0))),
                                                                 lambda other: size(other) > size(run)), F.lit("")).otherwise(run))

    def add(at: Column, item: Column) -> Column:
        run, group = item["run"], item["group"]
        # A group's separator stands before it; groups of a run that was replaced are passed over.
        return (F.when(at["skip"] > 0, F.struct(at["out"].alias("out"), (at["skip"] - 1).alias("skip")))
                .otherwise(F.struct(F.concat(at["out"], F.regexp_extract(group, "^[ -]?", 0), F.when(run != "", card_pseudonym(run, key))
                                             .otherwise(F.regexp_replace(group, "[ -]", ""))).alias("out"),
                                    F.when(run != "", F.size(F.split(run, "[ -]")) - 1).otherwise(0).alias("skip"))))

    best = F.transform(F.regexp_extract_all(found, F.lit(GROUPS), F.lit(1)), longest)
    groups = F.regexp_extract_all(found, F.lit("([ -]?[0-9]++)"), F.lit(1))
    parts = once(best, lambda best: F.zip_with(free(best), groups, lambda run, group: F.struct(run.alias("run"), group.alias("group"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("skip"))
    return F.when(is_card(found), card_pseudonym(found, key)).otherwise(F.aggregate(parts, start, add, lambda at: at["out"]))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of what ANY found, or the text itself where it is no valid value."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    phone = F.concat(F.substr(digits, F.lit(1), size - 10), digits_permuted(F.right(digits, F.lit(10)), key, "phone"))
    quad = F.split(found, r"\.")
    number = F.aggregate(quad, F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    address = once(permuted(number, (1 << 16, 1 << 16), key, "address"), lambda n: F.concat_ws(
        ".", *(F.pmod(F.floor(n / (1 << shift)), F.lit(256)).cast("string") for shift in (24, 16, 8, 0))))
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    date = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, DAY_HALVES, key, "date").cast("int")), "yyyy-MM-dd")
    mail = F.concat(F.lit("user-"), F.substr(F.sha2(F.concat(F.lit(key), F.lower(found), F.lit(key)), 256), F.lit(1), F.lit(16)), F.lit("@example.com"))
    return (F.when(found.contains("@"), mail).when(found.startswith("+"), refilled(found, phone))
            .when(found.rlike(f"^(?:{ADDRESS})$"), address).when(found.rlike(f"^(?:{DATE})$"), F.coalesce(date, found))
            .otherwise(cards_replaced(found, key)))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """docs with pseudonyms in the text column, and how many values were replaced in count_col.

    Invalid values, such as a card number with a wrong check digit or the 31st of June, stay. Null stays null with a
    count of 0. Rows are independent, so repeated rows stay equal.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"({ANY})"), F.lit(1))
    between = F.split(F.col(text_col), ANY, -1)
    named = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))
    replaced = once(named, lambda named: F.struct(
        F.array_join(F.zip_with(between, named, lambda gap, value: F.concat(gap, F.coalesce(value["new"], F.lit("")))), "").alias("text"),
        F.size(F.filter(named, lambda value: value["old"] != value["new"])).cast("long").alias("count")))
    untouched = F.struct(F.col(text_col).alias("text"), F.lit(0).cast("long").alias("count"))
    names = [name for name in docs.columns if name != count_col]
    result = F.when(F.col(text_col).rlike(ANY), replaced).otherwise(untouched)
    wrapped = docs.select(F.struct(*names).alias("row"), result.alias("result"))
    return wrapped.select(*(F.col("result.text").alias(name) if name == text_col else F.col(f"row.`{name}`") for name in names), F.col("result.count").alias(count_col))
