"""Stop words for the languages that the rules and models support by default."""

# Articles, pronouns, prepositions, conjunctions and auxiliary verbs.
_BY_LANGUAGE = {
    "en": """a about after all an and are as at be been but by can for from had has have he her his
        if in is it its not of on or she that the their there they this to was we were which will
        with would you""",
    "de": """aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat
        im in ist mit nach nicht oder sich sie sind und von war wie wird zu""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas
        plus pour que qui se son sont sur un une vous""",
    "es": """a al como con de del el en es este ha la las lo los más no o para pero por que se su
        sus un una y""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
