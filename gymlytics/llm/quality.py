"""Quality rules: a table of thresholds compiled into one Spark projection.

All measures come from built-in functions over the text's own words and lines; nothing is
shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "\\x20\\x09-\\x0D"
SYMBOLS = "[#*$%&|<>]"

# Words of other scripts than Latin, which have no list of function words here.
OTHER_SCRIPT = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsCommon}\p{IsInherited}]][\p{L}\p{M}]*"

# The most frequent function words of languages in Latin script.
STOP_WORDS = tuple(dict.fromkeys(" ".join((
    "the of and to a in is that for it was with be by on are",  # English
    "der die und das den von zu mit sich des auf für ist im ein eine",  # German
    "le la les et du un une est pour que qui dans par au",  # French
    "el los las y en se por con una para del de al lo",  # Spanish
    "o os as um uma não do da dos das em no na com mais",  # Portuguese
    "il che di è per non sono della nel gli dei alla",  # Italian
    "het een van dat niet op te zijn voor met aan",  # Dutch
    "och att det som en på är av för inte till den med har",  # Swedish
    "og at det er som en til på af ikke med har jeg de å",  # Danish, Norwegian
    "og að er sem á í til við það ekki",  # Icelandic
    "ja on ei se että oli ovat mutta kun myös hän",  # Finnish
    "ja on ei et see oli kui ka aga mis",  # Estonian
    "un ir ar no uz par kas bet tas lai",  # Latvian
    "ir kad su į iš tai bet kaip yra nuo",  # Lithuanian
    "i w z na do nie się to że jest od po jak",  # Polish
    "a se v na je že s z do o pro ale jako sa že si",  # Czech, Slovak
    "i u je na se da su za od ne in je da so ki",  # Croatian, Bosnian, Serbian, Slovene
    "a az és hogy nem egy is meg volt ez van",  # Hungarian
    "și în de la cu nu pe care este din mai",  # Romanian
    "dhe në të e për me një nga që është",  # Albanian
    "ve bir bu da de için ile çok olarak ne daha gibi",  # Turkish
    "və bir bu ilə üçün da də ki",  # Azerbaijani
    "va bu bir bilan uchun ham",  # Uzbek
    "yang dan di ini itu dengan untuk dari pada tidak adalah ke",  # Indonesian, Malay
    "ang ng sa na mga at ay ito hindi",  # Tagalog
    "và của là có không được trong cho một những các",  # Vietnamese
    "na ya wa kwa ni katika za la kuwa hii",  # Swahili
    "da na a ta ya ba shi wannan",  # Hausa
    "ati ni ti si awọn ń tí ní",  # Yoruba
    "iyo waa oo ka ku in uu ee",  # Somali
    "ukuthi futhi le kule kodwa ukuba",  # Zulu, Xhosa
    "die en van het nie is wat vir om",  # Afrikaans
    "i els les amb que és per una no",  # Catalan
    "e o a de que do da en unha non",  # Galician
    "eta da ez du bat zen izan ere dira",  # Basque
    "y yn a i o ar mae yr",  # Welsh
    "an na agus ar ag le go is",  # Irish
    "la kaj de en estas ne al por",  # Esperanto
)).split()))


@dataclass(frozen=True)
class Rule:
    """A document fails when `part` is below `least` or above `most` per hundred of `whole`.

    The rule is left out when `unless` is more than half of `whole`.
    """

    name: str
    part: str
    whole: str
    least: float = 0
    most: float = float("inf")
    unless: str | None = None


MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_stop_words", "n_other_script",
            "n_repeat_words")

RULES = (
    Rule("word length", "word_chars", "n_words", least=200, most=2000),
    Rule("symbols", "n_symbols", "n_words", most=30),
    Rule("stop words", "n_stop_words", "n_words", least=3, unless="n_other_script"),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=50),
    Rule("shouting", "n_exclamations", "n_words", most=30),
)


def _repeated_words(words: str, spots: str) -> Column:
    """Words inside windows of three that occur twice or more.

    `spots` holds a number per window, sorted: the upper bits are the window's hash and the
    lower bits its position, so equal windows are neighbours. Neighbours count only when their
    words are equal.
    """
    return F.expr(f"""
        size(array_distinct(flatten(transform(filter(
            transform({spots}, (s, i) -> if(
                (i > 0 and (s >> _bits) = ({spots}[i - 1] >> _bits)
                       and slice({words}, cast(s & _mask as int) + 1, 3) = slice({words}, cast({spots}[i - 1] & _mask as int) + 1, 3))
                or (i < size({spots}) - 1 and (s >> _bits) = ({spots}[i + 1] >> _bits)
                       and slice({words}, cast(s & _mask as int) + 1, 3) = slice({words}, cast({spots}[i + 1] & _mask as int) + 1, 3)),
                s & _mask, -1L)), p -> p >= 0), p -> array(p, p + 1, p + 2)))))""")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with the counts that rules refer to.

    The counts form a generated row: filters on them then use the finished counts, whereas the
    optimizer would copy the computation of plain columns into each filter.
    """
    docs = docs.drop(*MEASURES)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{WHITE}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    stop = F.filter("_words", lambda w: w.isin(*STOP_WORDS))
    windows = F.expr("""if(size(_words) < 3, cast(array() as array<bigint>), sort_array(transform(
        slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),
        (h, i) -> shiftleft(h * 31 * 31 + _hashes[i + 1] * 31 + _hashes[i + 2], _bits) | i)))""")
    return (docs.withColumns({"_words": words, "_lines": lines})
            .withColumns({"_hashes": F.transform("_words", lambda w: F.hash(w).cast("long")),
                          "_bits": F.length(F.bin(F.size("_words")))})
            .withColumns({"_windows": windows, "_mask": F.expr("shiftleft(1L, _bits) - 1")})
            .select("*", F.inline(F.array(F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.size(stop).cast("long").alias("n_stop_words"),
                F.regexp_count(text, F.lit(OTHER_SCRIPT)).cast("long").alias("n_other_script"),
                _repeated_words("_words", "_windows").cast("long").alias("n_repeat_words")))))
            .drop("_words", "_lines", "_hashes", "_bits", "_windows", "_mask"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """Whether a measured document meets every rule; a share of nothing counts as 0."""
    verdict = F.lit(True)
    for rule in rules:
        share = F.coalesce(F.try_divide(F.col(rule.part) * 100, F.col(rule.whole)), F.lit(0.0))
        holds = (share >= rule.least) & (share <= rule.most)
        verdict = verdict & (holds | (F.col(rule.unless) * 2 > F.col(rule.whole)) if rule.unless else holds)
    return verdict


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, least_words: int = 50,
                  most_repeated: int = 50) -> DataFrame:
    """docs with the measures, base_failed and kept.

    base_failed: fewer than `least_words` words, or more than `most_repeated` percent of them
    inside repeated three-word windows. kept: not base_failed, and every rule holds. A null or
    empty text has no words and fails. Columns of docs named like a result column are replaced;
    repeated rows are judged alike.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    return measure(docs, text_col).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
