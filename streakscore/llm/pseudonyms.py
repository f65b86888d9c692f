"""Format-preserving pseudonyms for personal data, written in SQL functions.

Numbers that pass their own check (card, account, phone and social security numbers, network addresses) and real
dates are permuted within their format by a keyed Feistel network: the value is split in two, and each half
in turn is moved round its range by a keyed hash of the other.  That is a permutation, so different values stay
different, equal values stay equal in every document, and the result passes the same check.  Names before
an @ and the values of keys, tokens and passwords are permuted letter for letter and digit for digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
FIRST_DAY, DAYS = "1900-01-01", (319, 229)

MAIL = r"[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
ACCESS_KEY = r"(?:AKIA|ASIA)[A-Z0-9]{12,}"
# The value ends before the next parameter of an address (`&name=`).
INNER = r"""(?!&[\w.-]+=)[^\s"']"""
SECRET = rf"""(?i:password|passwd|token|secret|api_?key)\s{{0,2}}[=:]\s{{0,2}}["']?(?:{INNER}){{5,}}(?:{INNER})(?<![.,;!?])"""
ISO_DATE = r"\d{4}-\d\d-\d\d"
DOT_DATE = r"\d\d\.\d\d\.\d{4}"
SLASH_DATE = r"\d\d/\d\d/\d{4}"
SHORT_DATE = r"\d\d?/\d\d?/\d{4}"
YEAR_FIRST = r"\d{4}/\d\d/\d\d"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
PHONE = r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]?\d{4}"
ABROAD = r"\+(?!1\D)\d{1,3}(?:(?:[ .-]|[ .-]?\(\d{1,4}\)[ .-]?)?\d{2,12}){1,5}"
ACCOUNT = r"[A-Z]{2}\d\d(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})"
FIVE_GROUPS = r"\d{4}(?: \d{4}){4}"
GROUPED = r"(?:\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5}|\d{13,19})(?!\d)"
CARD = rf"{FIVE_GROUPS}(?!\d| \d)|{GROUPED}(?:[ -](?!{SOCIAL}|{PHONE}|{SLASH_DATE})\d{{1,3}}(?!\d))?|\d(?:(?![ -]{GROUPED})[ -]?\d){{12,18}}"
NUMBERS = "|".join((ISO_DATE, DOT_DATE, SHORT_DATE, YEAR_FIRST, ADDRESS, SOCIAL, PHONE, ABROAD, ACCOUNT, CARD))
ANY = rf"(?<![\w.%+-])(?:{MAIL}|{ACCESS_KEY}|{SECRET})|(?<![\w.+-])(?:{NUMBERS})(?!(?!T\d\d:)\w|[.-]\d)"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is(pattern: str, value: str = "x") -> str:
    return f"{value} rlike {_text(f'^(?:{pattern})$')}"


def _keyed(key: str, *parts: str) -> str:
    return f"sha2(concat_ws(':', {_text(key)}, {', '.join(parts)}), 256)"


def _permuted(key: str, kind: str, value: str, sizes: tuple[int, int], use: str) -> str:
    """SQL that permutes a number below sizes[0] * sizes[1] and passes it to `use` as n."""
    a, b = sizes
    turn = lambda half, other, size: (
        f"(v.{half} + cast(conv(substr({_keyed(key, _text(kind), 'r', f'v.{other}')}, 1, 15), 16, 10) as bigint)) % {size}L"
    )
    halves = (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('a', m div {b}L, 'b', m % {b}L), (v, r) -> if(r % 2 = 1, "
        f"named_struct('a', {turn('a', 'b', a)}, 'b', v.b), named_struct('a', v.a, 'b', {turn('b', 'a', b)})))"
    )
    return (
        f"transform(transform(transform(array(cast({value} as bigint)), m -> {halves}), w -> w.a * {b}L + w.b), n -> {use})[0]"
    )


def _in_layout(digits: str, skip: str = "0") -> str:
    """x with its digits after the first `skip` replaced in order."""
    before = "length(regexp_replace(substr(x, 1, i), '[^0-9]', ''))"
    return (
        f"transform(array({digits}), d -> array_join(transform(split(x, ''), (c, i) -> "
        f"if(c between '0' and '9' and {before} >= {skip}, substr(d, {before} - {skip} + 1, 1), c)), ''))[0]"
    )


def _spelled(key: str, value: str) -> str:
    """Feistel over the characters of a word: letters stay letters, digits digits, all else as it is."""
    moved = lambda low, size: f"chr({ord(low)} + (ascii(c) - {ord(low)} + k) % {size})"
    shift = lambda half, other: (
        f"array_join(transform(split(v.{half}, ''), (c, i) -> transform(array(cast(conv(substr("
        f"{_keyed(key, 'r', f'v.{other}', 'i div 32')}, 1 + 2 * (i % 32), 2), 16, 10) as int)), k -> case "
        f"when c between '0' and '9' then {moved('0', 10)} when c between 'a' and 'z' then {moved('a', 26)} "
        f"when c between 'A' and 'Z' then {moved('A', 26)} else c end)[0]), '')"
    )
    halves = (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('a', substr(s, 1, length(s) div 2), 'b', substr(s, length(s) div 2 + 1)), "
        f"(v, r) -> if(r % 2 = 1, named_struct('a', {shift('a', 'b')}, 'b', v.b), named_struct('a', v.a, 'b', {shift('b', 'a')})))"
    )
    return f"transform(transform(array({value}), s -> {halves}), w -> concat(w.a, w.b))[0]"


def _date(key: str, pattern: str, layout: str) -> str:
    """A date moves within its own span of about 200 years, of which the years 100 to 9899 have whole ones."""
    span = DAYS[0] * DAYS[1]
    day = f"datediff(cast(try_to_timestamp(x, '{layout}') as date), date'{FIRST_DAY}')"
    start = f"cast(floor({day} / {span}) as int)"
    use = f"date_format(date_add(date'{FIRST_DAY}', cast(n as int) + {start} * {span}), '{layout}')"
    return f"when {_is(pattern)} then if({start} between -9 and 39, {_permuted(key, 'date', f'pmod({day}, {span})', DAYS, use)}, x)"


def _rest_of_97(value: str) -> str:
    """SQL for the rest that an account number leaves when divided by 97, A counting as 10 and Z as 35."""
    return (
        f"aggregate(split({value}, ''), 0, (m, c) -> case when c between '0' and '9' then (m * 10 + cast(c as int)) % 97 "
        f"when c between 'A' and 'Z' then (m * 100 + ascii(c) - 55) % 97 else m end)"
    )


def pseudonym(key: str) -> str:
    """SQL for the pseudonym of a found value x; x itself where its check fails.

    A short number after a card number in one of the usual layouts is part of it only if the card is not valid without.
    """
    digits = "regexp_replace(x, '[^0-9]', '')"
    ten = f"right({digits}, 10)"
    part = lambda n: f"cast(split(x, '[.]')[{n}] as bigint)"
    phone = f"((cast(substr({ten}, 1, 3) as bigint) - 200) * 800 + cast(substr({ten}, 4, 3) as bigint) - 200) * 10000 + cast(right({ten}, 4) as bigint)"
    new_phone = "concat(cast(n div 8000000 + 200 as string), cast(n div 10000 % 800 + 200 as string), lpad(cast(n % 10000 as string), 4, '0'))"
    area = f"cast(substr({digits}, 1, 3) as bigint)"
    social = f"(({area} - if({area} > 666, 2, 1)) * 99 + cast(substr({digits}, 4, 2) as bigint) - 1) * 9999 + cast(right({digits}, 4) as bigint) - 1"
    new_area = "n div 989901 + if(n div 989901 >= 665, 2, 1)"
    new_social = f"concat(lpad(cast({new_area} as string), 3, '0'), lpad(cast(n div 9999 % 99 + 1 as string), 2, '0'), lpad(cast(n % 9999 + 1 as string), 4, '0'))"
    cards = " ".join(
        f"when {n} then "
        + _permuted(
            key, "card", f"substr({digits}, 2, {n - 2})", (10 ** ((n - 2) // 2), 10 ** (n - 2 - (n - 2) // 2)),
            f"transform(array(concat(left({digits}, 1), lpad(cast(n as string), {n - 2}, '0'))), "
            "p -> concat(p, filter(sequence(0, 9), q -> luhn_check(concat(p, cast(q as string))))[0]))[0]",
        )
        for n in range(13, 20)
    )
    valid = lambda value: f"length(regexp_replace({value}, '[^0-9]', '')) between 13 and 19 and luhn_check(regexp_replace({value}, '[^0-9]', ''))"
    usual = f"regexp_extract(x, {_text(f'^{GROUPED}')}, 0)"
    # A year or another group of four may stand before a card as well as after it.
    late = f"({_is(FIVE_GROUPS)} and not ({valid('left(x, 19)')}) and {valid('right(x, 19)')})"
    card = f"case when {late} then right(x, 19) when {valid(usual)} then {usual} when {valid('x')} then x else '' end"
    new_card = f"transform(array({card}), x -> if(x = '', x, {_in_layout(f'case length({digits}) {cards} end')}))[0]"
    secret = f"regexp_replace(x, {_text("""^[^=:]*[=:][ ]*["']?""")}, '')"
    country = "if(x rlike '^[+][0-9]{1,3}[^0-9]', length(regexp_extract(x, '^[+]([0-9]+)', 1)), 2)"
    abroad = _in_layout(_spelled(key, f"substr({digits}, {country} + 1)"), country)
    plain = "replace(x, ' ', '')"
    checked = f"{_rest_of_97(f'concat(substr({plain}, 5), left({plain}, 4))')} = 1"
    with_check = f"concat(left(x, 2), lpad(cast(98 - {_rest_of_97("concat(w, left(x, 2), '00')")} as string), 2, '0'), w)"
    account = f"transform(array({_spelled(key, f'substr({plain}, 5)')}), w -> {with_check})[0]"
    spaced = f"if(x like '% %', rtrim(regexp_replace({account}, '(.{{4}})', '$1 ')), {account})"
    return f"""case
        {_date(key, ISO_DATE, 'yyyy-MM-dd')}
        {_date(key, DOT_DATE, 'dd.MM.yyyy')}
        {_date(key, SLASH_DATE, 'MM/dd/yyyy')}
        {_date(key, SHORT_DATE, 'M/d/yyyy')}
        {_date(key, YEAR_FIRST, 'yyyy/MM/dd')}
        when {_is(ADDRESS)} then {_permuted(key, 'address', f"(({part(0)} * 256 + {part(1)}) * 256 + {part(2)}) * 256 + {part(3)}",
                                            (65536, 65536), "concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)")}
        when {_is(SOCIAL)} then {_in_layout(_permuted(key, 'social', social, (898 * 99, 9999), new_social))}
        when {_is(PHONE)} then {_in_layout(_permuted(key, 'phone', phone, (640000, 10000), new_phone), f"(length({digits}) - 10)")}
        when {_is(ABROAD)} then if(length({digits}) between 8 and 15, {abroad}, x)
        when {_is(ACCOUNT)} then if({checked}, {spaced}, x)
        when {_is(CARD)} then concat(if({late}, left(x, 5), ''), {new_card}, substr(x, length({card}) + if({late}, 6, 1)))
        when {_is(ACCESS_KEY)} then concat(left(x, 4), {_spelled(key, 'substr(x, 5)')})
        when {_is(SECRET)} then concat(left(x, length(x) - length({secret})), {_spelled(key, secret)})
        else {_spelled(key, 'x')} end"""


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Per document: doc_id, text with pseudonyms, and n_replaced, the number of values changed.

    docs has doc_id and text; other columns are ignored.  A null text stays null with n_replaced 0.  The same
    key gives the same pseudonyms in every run; whoever lacks it cannot undo them.
    """
    found = docs.select("doc_id", "text", F.expr(f"regexp_extract_all(text, {_text(ANY)}, 0)").alias("found"))
    renamed = found.select("*", F.expr(f"transform(found, x -> {pseudonym(key)})").alias("new"))
    between = f"transform(split(text, {_text(ANY)}, -1), (p, i) -> concat(p, if(i < size(new), new[i], '')))"
    return renamed.select(
        "doc_id",
        F.expr(f"if(size(found) > 0, array_join({between}, ''), text)").alias("text"),
        F.expr("coalesce(size(filter(arrays_zip(found, new), z -> z.found <> z.new)), 0)").cast("long").alias("n_replaced"),
    )
