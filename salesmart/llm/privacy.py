"""Replaces personal data in texts by surrogates of the same kind and shape.

Found are e-mail addresses, phone numbers (international, with a leading zero, or
ten digits), card numbers, IPv4 and IPv6 addresses, bank accounts (IBAN), national
ids of several countries, and names in Latin, Cyrillic or Arabic script. A name is
one or two words after a title, two after a phrase that introduces a person ("my name
is"), or a known given name with a surname, also in capitals, and with the surname
first where it stands alone ("Smith, John"). Surrogates
depend on a secret key and on the entity alone, so an entity reads the same in
every document (coreference). They are made by reversible steps, so two entities
never get the same surrogate, whatever the size of the corpus:

* letters and digits are shifted within their own alphabet (vowels, consonants,
  digits, of Latin or Cyrillic script, capitals kept), each by an amount that
  depends on all characters before it, then once more from the other end;
* a card number's check digit keeps its relation to the other digits;
* an IBAN keeps its country, and its check digits their relation to the rest;
* an IPv6 address is written in full first, so all its spellings read the same;
* an IPv4 address passes through a keyed network of four rounds on its halves;
* a given name is exchanged for another of the same gender and script; any other word
  of a name is ciphered again as long as the result is a known given name.

Everything is a Spark SQL expression on the row itself: no shuffle, no join and
no Python. ``check_surrogates`` verifies distinctness over a whole corpus.

Defined cases: a null text stays null, other columns are untouched; repeated
rows get equal texts; separators, brackets and spacing are kept as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Given names by script and gender; a surrogate comes from the same list.
GIVEN_NAMES = [names.split() for names in (
        "Alice Anna Clara Elena Emma Julia Laura Linda Maria Nina Sarah Sophie Abigail Agnes Alexandra Alicia Amanda Amelia Amy Ana "
        "Andrea Angela Anita Anne Annette Astrid Barbara Beatrice Birgit Brenda Camille Carla Carmen Carol Caroline Catherine "
        "Charlotte Chloe Christina Christine Claudia Cristina Cynthia Deborah Diana Donna Dorothy Eleanor Elisabeth Elizabeth Ellen "
        "Emily Erika Esther Eva Fatima Fiona Florence Francesca Gabriela Giulia Hannah Heather Heidi Helen Helena Inés Ingrid Irene "
        "Isabel Isabella Jane Janet Jennifer Jessica Joan Johanna Josephine Judith Julie Karen Katharina Katherine Kathleen Kelly "
        "Kimberly Kristin Lena Lisa Louise Lucia Lucy Manon Margaret Marie Marta Martha Mary Megan Melissa Michelle Monica Monika "
        "Nancy Natalie Nathalie Nicole Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa Ruth Sabine Samantha "
        "Sandra Sara Sharon Silvia Simone Sofia Stefanie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valerie "
        "Vanessa Vera Veronica Victoria Virginia Wendy Yasmin Yvonne Zoe "
        "Aisha Amina Ananya Deepa Fang Hui Jing Kavita Khadija Lakshmi Layla Leila Mei Meera Mariam Nadia Noor Padma Sakura Sunita Xiu Yan Yuki Zahra Zainab",
        "Adam Carlos Daniel David James John Lukas Martin Michael Paul Peter Thomas Aaron Adrian Ahmed Alan Albert Alberto Alejandro "
        "Alessandro Alexander Alfred Ali Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon Brian Bruce "
        "Bruno Carl Charles Christian Christoph Christopher Claude Craig Dennis Diego Dieter Dominik Donald Douglas Edward Emil "
        "Enrique Eric Erik Ethan Eugene Fabian Felix Fernando Francesco Francisco Franz François Frederick Friedrich Gabriel Gary "
        "George Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Günter Hans Harold Harry Heinrich Helmut Henri Henry Hugo Ian "
        "Ibrahim Ivan Jacob Jan Jason Javier Jean Jeffrey Jens Jeremy Jerry Joachim Johannes Jonas Jonathan Jorge Joseph Joshua José "
        "Juan Julien Justin Jürgen Karl Keith Kenneth Kevin Klaus Kurt Larry Leon Leonard Louis Luca Luis Manuel Marco Marcel Marcus "
        "Mario Markus Matthew Matthias Maximilian Miguel Mohammed Nathan Nicholas Nicolas Oliver Omar Oscar Pablo Patrick Pedro Philip "
        "Philippe Pierre Rafael Ralph Raymond Ricardo Richard Robert Roberto Roger Roland Ronald Russell Ryan Samuel Scott Sebastian "
        "Sergio Simon Stefan Stephen Steven Terry Theodore Timothy Tobias Tom Uwe Victor Vincent Walter Werner William Wolfgang "
        "Zachary "
        "Abdullah Amit Arjun Bilal Chen Hamza Hassan Hiroshi Hussein Jun Kenji Khalid Mahmoud Mustafa Raj Rahul Rajesh Sanjay Takashi Vijay Wei Yusuf",
        "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Александра Алина Алла Анастасия Валентина Валерия Варвара Вероника "
        "Виктория Галина Дарья Диана Евгения Екатерина Елизавета Жанна Зинаида Инна Карина Кристина Ксения Лариса Лидия Любовь Людмила "
        "Маргарита Марина Надежда Нина Оксана Полина Раиса София Тамара Ульяна Юлия Яна",
        "Александр Алексей Дмитрий Иван Михаил Николай Павел Сергей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий "
        "Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Евгений Егор Игорь "
        "Илья Кирилл Константин Лев Леонид Максим Матвей Никита Олег Пётр Роман Руслан Семён Станислав Степан Тимофей Фёдор Эдуард "
        "Юрий Яков Ярослав",
        "فاطمة عائشة مريم زينب خديجة ليلى سارة نور هدى سلمى أمينة رانيا",
        "محمد أحمد علي عمر حسن حسين خالد إبراهيم يوسف مصطفى محمود سعيد",
)]
#: Letters and digits that may stand for each other.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
]
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"

_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IP4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_IP6 = (rf"(?<![\p{{L}}\p{{N}}:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)"
        r"(?![\p{L}\p{N}:]|\.\d)")
_IP = f"{_IP4}|{_IP6}"
_ALONE, _ENDS = r"(?<![\p{L}\p{N}.,_+-])", r"(?![\p{L}\p{N}_]|[.,-]\d)"
_PHONE = "|".join([
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\p{L}\d+])(?:\+|00)[1-9](?:[ ./-]?\(?\d\)?){7,14}(?!\d)",
    # With a leading zero, but no date.
    _ALONE + r"(?!\d\d[./-]\d\d[./-]\d{4})\(?0[1-9]\d{0,3}\)?(?:[ ./-]?\d){7,9}" + _ENDS,
    _ALONE + r"[2-9]\d{9}" + _ENDS,
])
_CARD = r"(?<![\d.])(?!00[1-9])\d(?:[ -]?\d){12,18}(?![\d])"
_IBAN_COUNTRIES = ("AD|AE|AL|AT|AZ|BA|BE|BG|BH|BR|BY|CH|CR|CY|CZ|DE|DK|DO|EE|EG|ES|FI|FO|FR|GB|GE|GI|GL|GR|GT|HR|HU|IE|IL|IQ|IS|IT|JO|KW|KZ|LB|LC|LI|"
                   "LT|LU|LV|LY|MC|MD|ME|MK|MR|MT|MU|NL|NO|PK|PL|PS|PT|QA|RO|RS|SA|SC|SE|SI|SK|SM|ST|SV|TL|TN|TR|UA|VA|VG|XK")
_IBAN = rf"(?<![\p{{L}}\p{{N}}])(?:{_IBAN_COUNTRIES})\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![\p{{L}}\p{{N}}])"
#: National ids: United States, Brazil, Russia, Great Britain, Spain, Italy.
_ID = _ALONE + "(?:" + "|".join([
    r"\d{3}-\d\d-\d{4}", r"\d{3}\.\d{3}\.\d{3}-\d\d", r"\d{3}-\d{3}-\d{3} \d\d", r"[A-CEGHJ-PR-TW-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D]",
    r"(?:\d{8}|[XYZ]-?\d{7})-?[A-Z]", r"[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]"]) + ")" + _ENDS
#: Country codes of phone numbers.
_CODE = r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_SURNAME = r"\p{Lu}[\p{Ll}]+(?:-\p{Lu}[\p{Ll}]+)?"
#: By initial, which spares most comparisons; in Latin and Cyrillic script also in capitals.
_FORMS = sorted({form for names in GIVEN_NAMES for name in names for form in (name, name.upper())})
_GIVEN = "|".join(f"{initial}(?:{'|'.join(form[1:] for form in _FORMS if form[0] == initial)})" for initial in sorted({form[0] for form in _FORMS}))
#: What a person's name follows.
CUES = "[Mm]y name is|I am|[Ss]igned by|[Ww]ritten by|[Cc]ontact|[Nn]ame:|[Aa]uthor:|[Rr]egards,|[Ss]incerely,"
#: After a given name, these make a place or an institution of it.
PLACES = ("Airport|Avenue|Award|Cathedral|City|College|County|Falls|Foundation|Hospital|Institute|Island|Islands|Library|Museum|Prize|River|Road|School|Square|"
          "Station|Street|University")
_AFTER_GIVEN = rf"(?!(?:{PLACES})\b)(?:{_SURNAME}|\p{{Lu}}{{2,}}|\p{{IsArabic}}{{2,}})(?![\p{{L}}])"
_NAME = (rf"(?=[\p{{Lu}}\p{{IsArabic}}])(?:(?<=\b(?:{TITLES})\.? ){_SURNAME}(?: {_SURNAME})?|(?<=\b(?:{CUES})[ \n]){_SURNAME} {_SURNAME}(?!\p{{L}})"
         rf"|(?<![\p{{L}}\p{{N}}])(?:{_GIVEN}) {_AFTER_GIVEN}|(?<![^\n;:(])(?:{_SURNAME}|\p{{Lu}}{{2,}}), (?:{_GIVEN})(?![^\n;.)]))")
#: In order of preference where two could start at one place.
KINDS = {"email": _EMAIL, "ip": _IP, "iban": _IBAN, "id": _ID, "card": _CARD, "phone": _PHONE, "name": _NAME}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())


def _amount(key: str, *parts: Column | str) -> Column:
    """A keyed number that depends on ``parts``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256), 1, 12), 16, 10).cast("bigint")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` names it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _shifted(letter: Column, amount: Column, alphabets: list[str]) -> Column:
    """A lower-case letter or digit moved along its alphabet; others stay."""
    out = letter
    for alphabet in alphabets:
        at = F.instr(F.lit(alphabet), letter)
        out = F.when(at > 0, F.substr(F.lit(alphabet), F.pmod(at - 1 + amount, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))).otherwise(out)
    return out


def _ciphered(key: str, kind: str, text: Column, alphabets: list[str] = ALPHABETS) -> Column:
    """Two passes over a lower-case text, from each end; reversible for everyone who has the key."""
    def one_pass(value: Column, turn: str) -> Column:
        step = lambda i: _shifted(F.substr(value, i, F.lit(1)), _amount(key, F.lit(kind), F.lit(turn), F.substr(value, F.lit(1), i - 1), i.cast("string")), alphabets)
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), step), "")

    done = lambda t: _let(F.reverse(one_pass(t, "forth")), lambda u: F.reverse(one_pass(u, "back")))
    return _let(text, lambda t: F.when(F.length(t) > 0, done(t)).otherwise(t))


def _refilled(shape: Column, letters: Column) -> Column:
    """``letters`` put in place of the letters and digits of ``shape``, with its capitals and separators."""
    def place(i: Column, letters: Column) -> Column:
        old = F.substr(shape, i, F.lit(1))
        new = F.substr(letters, F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), r"[^\p{L}\p{N}]", "")), F.lit(1))
        return F.when(~old.rlike(r"[\p{L}\p{N}]"), old).when(old != F.lower(old), F.upper(new)).otherwise(new)

    return _let(letters, lambda x: F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: place(i, x)), ""))


def _bare(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def _check_sum(digits: Column) -> Column:
    """The weighted digit sum behind card check digits, modulo 10."""
    def add(total: Column, i: Column) -> Column:
        d = (F.instr(F.lit("0123456789"), F.substr(digits, F.length(digits) - i, F.lit(1))) - 1) * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10


def _card(key: str, text: Column) -> Column:
    def whole(digits: Column, body: Column) -> Column:
        last = F.pmod(_check_sum(digits) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
        return F.concat(body, last)

    number = lambda d: _let(_ciphered(key, "card", F.substr(d, F.lit(1), F.length(d) - 1)), lambda body: whole(d, body))
    return _refilled(text, _let(_bare(text), number))


def _ip(key: str, text: Column) -> Column:
    part = lambda i: F.get(F.split(text, r"\."), F.lit(i)).try_cast("bigint")
    first = F.struct((part(0) * 256 + part(1)).alias("a"), (part(2) * 256 + part(3)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), ((s["a"] + _amount(key, F.lit("ip"), i.cast("string"), s["b"].cast("string"))) % 65536).alias("b"))
    mixed = F.aggregate(F.array(*map(F.lit, range(4))), first, turn)
    return _let(mixed, lambda s: F.concat_ws(".", *((s[h] / d).cast("bigint") % 256 for h in "ab" for d in (256, 1))))


def _ip6(key: str, text: Column) -> Column:
    groups = lambda side: F.filter(F.split(F.coalesce(F.get(F.split(F.lower(text), "::"), F.lit(side)), F.lit("")), ":"), lambda g: g != "")
    left, right = groups(0), groups(1)
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right))
    digits = F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), "")
    return F.regexp_replace(_ciphered(key, "ip6", digits, ["0123456789abcdef"]), "(.{4})(?=.)", "$1:")


def _iban(key: str, text: Column) -> Column:
    def due(country: Column, account: Column) -> Column:
        """The check number that belongs to an account."""
        def add(rest: Column, i: Column) -> Column:
            value = F.instr(F.lit("0123456789abcdefghijklmnopqrstuvwxyz"), F.substr(whole, i, F.lit(1))) - 1
            return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

        whole = F.concat(account, country, F.lit("00"))
        return F.lit(98) - F.aggregate(F.sequence(F.lit(1), F.length(whole)), F.lit(0), add)

    def number(bare: Column) -> Column:
        country, check, account = F.substr(bare, F.lit(1), F.lit(2)), F.substr(bare, F.lit(3), F.lit(2)).cast("int"), F.substr(bare, F.lit(5), F.length(bare))
        moved = lambda new: F.pmod(check - due(country, account) + due(country, new) - 2, F.lit(97)) + 2
        return _let(_ciphered(key, "iban", account), lambda new: F.concat(country, F.lpad(moved(new).cast("string"), 2, "0"), new))

    return _refilled(text, _let(_bare(text), number))


def _email(key: str, text: Column) -> Column:
    """The last label of the domain stays, so the address keeps its country or kind."""
    end = F.regexp_extract(text, r"\.[^.]+$", 0)
    rest = F.substr(text, F.lit(1), F.length(text) - F.length(end))
    return F.concat(_refilled(rest, _ciphered(key, "email", _bare(rest))), end)


def _phone(key: str, text: Column) -> Column:
    """The country code stays."""
    code = F.regexp_extract(text, _CODE, 0)
    rest = F.substr(text, F.length(code) + 1, F.length(text))
    return F.concat(code, _refilled(rest, _ciphered(key, "phone", _bare(rest))))


#: How often a word is ciphered at most to get away from known names. Each time, far less than one word in ten is one.
TRIES = 20


def _word(key: str, word: Column) -> Column:
    """A known given name moves along its own list; any other word is ciphered until it is no known name.

    That keeps the step reversible, so different words stay different.
    """
    lists = [[name.lower() for name in names] for names in GIVEN_NAMES]
    known = F.split(F.lit(" ".join(name for names in lists for name in names)), " ")

    def exchanged(bare: Column) -> Column:
        step = lambda text, i: F.when((i == 0) | F.array_contains(known, text), _ciphered(key, "name", text)).otherwise(text)
        out = _refilled(word, F.aggregate(F.sequence(F.lit(0), F.lit(TRIES)), bare, step))
        for names in lists:
            listed = F.split(F.lit(" ".join(names)), " ")
            shift = _amount(key, F.lit("given"), F.lit(names[0])) % (len(names) - 1) + 1
            at = F.array_position(listed, bare)
            other = F.element_at(listed, (F.pmod(at - 1 + shift, F.lit(len(names))) + 1).cast("int"))
            out = F.when(at > 0, F.when(word == F.upper(word), F.upper(other)).otherwise(F.initcap(other))).otherwise(out)
        return out

    return _let(_bare(word), exchanged)


def kind_of(entity: Column) -> Column:
    """The kind of an entity, told from its own form."""
    return (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(rf"^(?:{_IP})$"), "ip")
            .when(entity.rlike(rf"^(?:{_IBAN})$"), "iban").when(entity.rlike(rf"^(?:{_ID})$"), "id")
            .when(entity.rlike(r"^[\p{Lu}\p{IsArabic}]"), "name").when(entity.rlike(rf"^(?:{_CARD})$"), "card").otherwise("phone"))


def surrogate(entity: Column, key: str) -> Column:
    """The entity's replacement under ``key``."""
    name = F.array_join(F.transform(F.split(entity, " "), lambda w: _word(key, w)), " ")
    ip = F.when(F.contains(entity, F.lit(":")), _ip6(key, entity)).otherwise(_ip(key, entity))
    kind = kind_of(entity)
    return (
        F.when(kind == "email", _email(key, entity)).when(kind == "ip", ip).when(kind == "iban", _iban(key, entity))
        .when(kind == "id", _refilled(entity, _ciphered(key, "id", _bare(entity))))
        .when(kind == "card", _card(key, entity)).when(kind == "phone", _phone(key, entity)).otherwise(name))


def entities(text: Column) -> Column:
    """All entities of a text, in order."""
    # Only names have neither digits nor an at sign; looking for them alone is much quicker.
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(r"[@0-9]"), every(ENTITY)).otherwise(every(_NAME))


def with_surrogates(text: Column, found: Column, key: str) -> Column:
    """``text`` with each of its ``found`` entities replaced: the parts between them, joined by surrogates."""
    between = F.split(text, ENTITY, -1)
    joined = F.zip_with(between, F.transform(found, lambda e: surrogate(e, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; other columns stay."""
    return docs.withColumn("text", with_surrogates(F.col("text"), entities(F.col("text")), key))


def check_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity, spelling aside; empty if all are distinct."""
    found = docs.select(F.explode(entities(F.col("text"))).alias("entity")).distinct()
    plain = lambda c: F.concat_ws(":", kind_of(c), F.when(kind_of(c).isin("card", "phone", "iban", "id"), _bare(c)).otherwise(F.lower(c)))
    pairs = found.select(plain(F.col("entity")).alias("entity"), plain(surrogate(F.col("entity"), key)).alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").count().where("count > 1")


#: Key of the registered report; a deployment passes its own secret.
REPORT_KEY = "sample key, replace in production"


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, and how many of each kind it had."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = docs.withColumn("found", entities(F.col("text")))
    count = lambda kind: F.size(F.filter("found", lambda e: kind_of(e) == kind)).cast("bigint")
    return found.select("doc_id", with_surrogates(F.col("text"), F.col("found"), REPORT_KEY).alias("text"), *(count(k).alias(f"n_{k}") for k in KINDS))
