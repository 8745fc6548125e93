"""Synthetic labeled sentences for training a PII detector when no annotated data is available.

Template placeholders: # is any digit, % is a nonzero digit, ^ is a hexadecimal digit and ~ is a
word. Alternatives are pipe-delimited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.llm.columns import sanitize_text
from tellscope.llm.spans import SPANS_SCHEMA, empty_spans

MAX_CONTEXTS = 500

# Templates for the text before a value.
_NEUTRAL_PREFIXES = (
    "|~ ~ |~, ~ |~ ~: |~ ~. |~ ## ~ |~ ~ (|~ to |~ is |~ at |~ of |my ~ and ~ |~!! |~\n"
)
_PHONE_PREFIXES = (
    "call |Tel.: |phone |Fax |call ~ ~ |Telefon: |mobile number is |TEL |dial |ring ~ on |hotline: "
    "|my number is |her new number: |their number, |reach me at |text us on |our line is "
    "|about the order, call |~'s number is |contact him on |WhatsApp "
)
_CARD_PREFIXES = (
    "card |Visa: |card number |tarjeta |carte ~ |my card is |VISA |credit card no. "
)
_IDENTIFIER_PREFIXES = (
    "order |Invoice no. |SKU |tracking number: |serial |Ref |~/|id=|my order number is |case no. "
    "|ISO |EP |model |docket |patent ~ |call about ticket |flight |DOI |our part number: |page "
)
_QUANTITY_PREFIXES = (
    "about |nearly |$|€ |sales grew to |a population of |the total is |it costs |it fell by "
    "|the counter reached |more than |the number of ~ is |a budget of "
)

# Templates for the text after a value.
_SUFFIXES = "|.| ~ ~|, ~ ~|. ~|) ~|\n~ ~|!! ~| is ~| or ~"
_UNIT_SUFFIXES = " €| USD| people| km| bytes| views|,## ~| ~ts| tonnes"

_EMAILS = "~é~@~.org|ñ~.##@~#.~.com|~@~ü.de|~.~@~.net|~ç.#@~.fr"
_IPV6 = "2001:db8::^^^^|fe80::^^^:^^^^|^^^^" + ":^^^^" * 7
_PHONES = (
    "(%##) ###-####|%##-###-####|%##.###.####|%## ### ####|1-8##-###-####|0%# #######"
    "|0% ## ## ## ##|0%## ### ####|0%# #### ####|0%##/######|+%# ### ####|+% (###) ###-####"
    "|+%# ## #### ####|00%# ### ######|(0%#) ### ## ##|%##-###-#000"
)
_LOCAL_PHONES = "%##-####|%## ### ###|%### ####|%# ## ## ##"
_DATES = "19##-0%-1#|20##-1#-2#|1#.0%.19##|0%/2#/19##|%/%/20##|2#-0%-19##|0%.0%.20##|0%/1#/##"
_UNFORMATTED_NUMBERS = "%######|%########|%#########|0##########|%###########"
_CARDS = "################|%### #### #### ####|%###-####-####-####|3### ###### #####"
_IBANS = f"DE## #### #### #### #### ##|FR{'#' * 25}|GB## BANK #### #### #### ##|NL##BANK{'#' * 10}"
_SHORT_NUMBERS = "#.#|#.##|##.#|#.#.#|##-##|#/#|##/#"
_NON_PII_VALUES = (
    "#.##.###|##.#.#####|19##-20##|20##/##|###-###|##:##:##|#.########|##.######|# # # # #"
    "|978-#-###-#####-#|978##########|16###########|~@~|20##-0%-1# ##|## ## ##|####.##|^^:^^:^^"
    "|%###-%###|%####-####|0%.##-1#.##|0.####|10.####/#####|%#.#### %#.####"
)
_GROUPED_NUMBERS = "% ### ###|%#.###.###|% ### ### ###|%# ### ### ###|%.###.###.###|%## ### 000|%## ### ###"
_NUMBER_SERIES = (
    "20## 20## 20##|19## 19## 19## 20##|18## 19## 19## 19##|201#-201#-202#-202#|1# 2# 3# 4# 5#"
    "|1#00 2#00 3#00 4#00|1### 2### 4### 8###|1## 2## 3## 4##|%00 %00 1000|2## 5## 1###"
)
_FILING_NUMBERS = (
    "20##/#######|19##/######|20##-######|20##/####/##|20##.#####|20##-##-#####"
)

# Each entry is (kind, prefixes, value templates, suffixes). A kind of None marks a hard negative.
_EXAMPLE_TEMPLATES = (
    ("email", _NEUTRAL_PREFIXES, _EMAILS, _SUFFIXES),
    (
        "email",
        f"{_NEUTRAL_PREFIXES}|Email: ",
        "~ [at] ~ [dot] com|~.~(at)~.org",
        _SUFFIXES,
    ),
    ("ip", f"{_NEUTRAL_PREFIXES}|host |IP ", _IPV6, _SUFFIXES),
    ("card", f"{_NEUTRAL_PREFIXES}|{_CARD_PREFIXES}", _CARDS, _SUFFIXES),
    ("phone", _NEUTRAL_PREFIXES, _PHONES, _SUFFIXES),
    ("phone", _PHONE_PREFIXES, f"{_PHONES}|{_LOCAL_PHONES}", _SUFFIXES),
    ("phone", _PHONE_PREFIXES, f"{_UNFORMATTED_NUMBERS}|{_LOCAL_PHONES}", _SUFFIXES),
    (
        "phone",
        _NEUTRAL_PREFIXES,
        f"{_UNFORMATTED_NUMBERS}|{_LOCAL_PHONES}",
        " (mobile)| is my number| (fax) ~| is her cell",
    ),
    (
        "national_id",
        f"{_NEUTRAL_PREFIXES}|SSN |my number is ",
        "###-##-####",
        _SUFFIXES,
    ),
    (
        "national_id",
        "SSN: |social security number |SSN |my SSN is |taxpayer no. |tax id ",
        "#########|### ## ####",
        _SUFFIXES,
    ),
    ("iban", f"{_NEUTRAL_PREFIXES}|IBAN: |account |IBAN ", _IBANS, _SUFFIXES),
    (
        "birth_date",
        "born |DOB: |date of birth |geboren am |my birthday is |born in ~ on |né le |Birthdate: ",
        _DATES,
        _SUFFIXES,
    ),
    (None, _NEUTRAL_PREFIXES, _NON_PII_VALUES, _SUFFIXES),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}|{_CARD_PREFIXES}",
        f"{_SHORT_NUMBERS}|{_DATES}",
        _SUFFIXES,
    ),
    (
        None,
        f"{_IDENTIFIER_PREFIXES}|{_QUANTITY_PREFIXES}|Version |from |ISBN ",
        f"{_NON_PII_VALUES}|{_SHORT_NUMBERS}",
        _SUFFIXES,
    ),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|the number |Windows ",
        f"{_DATES}|{_UNFORMATTED_NUMBERS}",
        _SUFFIXES,
    ),
    (
        None,
        _IDENTIFIER_PREFIXES,
        f"{_CARDS}|{_UNFORMATTED_NUMBERS}|%##-###-####|###-##-####|AB{'#' * 14}",
        _SUFFIXES,
    ),
    (
        None,
        _IDENTIFIER_PREFIXES,
        f"{_UNFORMATTED_NUMBERS}|{_LOCAL_PHONES}|{_FILING_NUMBERS}|%##-#######-#######",
        _SUFFIXES,
    ),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|{_QUANTITY_PREFIXES}",
        f"{_UNFORMATTED_NUMBERS}|{_GROUPED_NUMBERS}|{'#' * 16}",
        _UNIT_SUFFIXES,
    ),
    (
        None,
        _QUANTITY_PREFIXES,
        f"{_UNFORMATTED_NUMBERS}|{_GROUPED_NUMBERS}|%##-%###|%{'#' * 9}000000",
        _SUFFIXES,
    ),
    (None, _NEUTRAL_PREFIXES, f"{_GROUPED_NUMBERS}|{_FILING_NUMBERS}", _SUFFIXES),
    (None, _NEUTRAL_PREFIXES, _NUMBER_SERIES, _SUFFIXES),
    (None, "#.|~ ##.|~ = 0.|~ #,", f"{'#' * 9}|{'#' * 14}|{'#' * 16}", _SUFFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, corpus: DataFrame | None = None
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, each with one PII value or hard negative.

    Rows built from the same template and prefix share a `family`. If `corpus` is given, each
    example is surrounded by context from a sample of up to 500 digit-free snippets of its texts.
    """
    template_index = F.col("id") % len(_EXAMPLE_TEMPLATES)

    def choose_option(field_index: int) -> Column:
        return _choose_by_hash(
            F.split(
                F.lit([entry[field_index] for entry in _EXAMPLE_TEMPLATES])[
                    template_index
                ],
                r"\|",
            ),
            field_index,
        )

    contexts = F.lit(_sample_contexts(corpus) if corpus is not None else [""])
    parts = spark.range(count).select(
        F.lit([entry[0] for entry in _EXAMPLE_TEMPLATES])[template_index].alias("kind"),
        F.concat_ws(":", template_index, choose_option(1)).alias("family"),
        F.concat(
            _choose_by_hash(contexts, 0), _fill_template(choose_option(1), 1)
        ).alias("before"),
        _fill_template(choose_option(2), 2).alias("value"),
        F.concat_ws(
            " ", _fill_template(choose_option(3), 3), _choose_by_hash(contexts, 4)
        ).alias("after"),
    )
    span = F.struct("kind", F.length("before"), F.length("before") + F.length("value"))
    spans = F.when(F.col("kind").isNull(), empty_spans()).otherwise(
        F.array(span).cast(SPANS_SCHEMA)
    )
    text = F.concat("before", "value", "after")
    return parts.select(text.alias("text"), spans.alias("spans"), "family")


def _sample_contexts(corpus: DataFrame) -> list[str]:
    snippet = F.regexp_extract(
        sanitize_text("text"), r"(?<!\S)[^\d@]{20,80} ", 0
    ).alias("stretch")
    snippets_df = corpus.select(snippet).distinct().orderBy(F.xxhash64("stretch"))
    return [row.stretch for row in snippets_df.take(MAX_CONTEXTS)] or [""]


def _choose_by_hash(options: Column, draw: int) -> Column:
    return options[F.pmod(F.xxhash64("id", F.lit(draw)), F.size(options))]


def _fill_template(form: Column, salt: int) -> Column:
    def fill_placeholder(char, index):
        hash_value = F.pmod(F.xxhash64("id", F.lit(salt), index), F.lit(100_000))
        return (
            F.when(char == "#", (hash_value % 10).cast("string"))
            .when(char == "%", (hash_value % 9 + 1).cast("string"))
            .when(char == "^", F.lower(F.hex(hash_value % 16)))
            .when(
                char == "~",
                F.translate(hash_value.cast("string"), "0123456789", "aeioulmnrs"),
            )
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(form, ""), fill_placeholder), "")
