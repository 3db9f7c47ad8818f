"""A small built-in English lemmatizer, used when no word lists or language model are provided.

It handles plurals and the most common irregular forms. It doesn't strip ``-ing`` or ``-ed``, since
distinguishing "morning" from "turning" requires a part-of-speech tagger.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, left, lit, when

from termtide.operators.lemmatizer import LexiconLemmatizer

# Function words and contraction fragments missing from Spark's default English stop words.
MORE_STOP_WORDS = """
    almost also although always among another anything aren couldn d didn doesn either else even ever every
    hadn hasn haven however isn ll m many may might much must neither never often one per perhaps rather re
    shall shouldn since something still therefore though thus upon us ve via wasn weren whether whose within
    without wouldn yet
""".split()

# Common lemmas with their irregular forms.
IRREGULAR_FORMS = {
    "become": "became",
    "begin": "began begun",
    "break": "broke broken",
    "bring": "brought",
    "build": "built",
    "buy": "bought",
    "catch": "caught",
    "child": "children",
    "choose": "chose chosen",
    "come": "came",
    "draw": "drew drawn",
    "eat": "ate eaten",
    "fall": "fell fallen",
    "feel": "felt",
    "find": "found",
    "foot": "feet",
    "get": "got gotten",
    "give": "gave given",
    "go": "goes went gone",
    "goose": "geese",
    "grow": "grew grown",
    "hear": "heard",
    "hold": "held",
    "keep": "kept",
    "know": "knew known",
    "lose": "lost",
    "make": "made",
    "man": "men",
    "mean": "meant",
    "meet": "met",
    "mouse": "mice",
    "run": "ran",
    "say": "said",
    "see": "saw seen",
    "send": "sent",
    "sit": "sat",
    "sleep": "slept",
    "speak": "spoke spoken",
    "stand": "stood",
    "take": "took taken",
    "teach": "taught",
    "tell": "told",
    "think": "thought",
    "tooth": "teeth",
    "wake": "woke woken",
    "woman": "women",
    "write": "wrote written",
}

# Exceptions to the general singularization rule, keyed by (singular suffix, plural suffix).
NOUN_CLASSES = {
    (
        "s",
        "s",
    ): "chaos diabetes economics ethics headquarters mathematics measles news physics politics series species",
    (
        "s",
        "ses",
    ): "alias atlas bias bonus bus campus canvas census chorus circus focus gas lens status surplus virus",
    (
        "is",
        "es",
    ): "analysis crisis diagnosis emphasis hypothesis oasis parenthesis synthesis thesis",
    ("f", "ves"): "calf elf half hoof leaf loaf scarf self shelf thief wolf",
    ("fe", "ves"): "housewife knife life midwife wife",
    (
        "o",
        "oes",
    ): "cargo domino echo embargo hero mosquito potato tomato tornado torpedo veto volcano",
    (
        "ie",
        "ies",
    ): "brownie calorie cookie genie goalie hippie movie prairie rookie selfie zombie",
    ("che", "ches"): "ache avalanche cache headache moustache niche",
    ("u", "us"): "bureau guru menu plateau",
    ("i", "is"): "alibi ski taxi",
}


def singular(word: Column) -> Column:
    """Singularize regular plurals (cities, boxes, dreams), leaving words like glass, virus and analysis unchanged."""
    length = F.length(word)
    return (
        when(~word.endswith("s"), word)
        .when(
            word.endswith("ies") & (length > 4),
            concat(left(word, length - 3), lit("y")),
        )
        .when(word.rlike("(ss|x|ch|sh)es$"), left(word, length - 2))
        .when(~word.rlike("[sui]s$") & (length > 3), left(word, length - 1))
        .otherwise(word)
    )


def english_lemmatizer(spark: SparkSession) -> LexiconLemmatizer:
    """Create a lemmatizer from the built-in English rules."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english") + MORE_STOP_WORDS
    entries = [
        (form, lemma)
        for lemma, forms in IRREGULAR_FORMS.items()
        for form in forms.split()
    ]
    for (suffix, plural_suffix), nouns in NOUN_CLASSES.items():
        entries += [
            (form, noun)
            for noun in nouns.split()
            for form in {noun, noun.removesuffix(suffix) + plural_suffix}
        ]
    return LexiconLemmatizer(
        spark.createDataFrame([(word,) for word in stop_words], "word string"),
        spark.createDataFrame(entries, "word_form string, lemma string"),
        unlisted=singular,
    )
