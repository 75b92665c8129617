"""Stop words by language. They are frequent in prose but rare in boilerplate such as menus."""

BY_LANGUAGE = {
    "en": """a an and are as at be been but by for from had has have he her his i in is it its not
        of on or she that the their they this to was we were which will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für
        hat ich im in ist mit nach nicht noch sich sie sind und von war wie wird zu""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on
        ou par pas plus pour que qui sa se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se si sin sobre su sus un una y ya""",
}

STOP_WORDS = frozenset(word for words in BY_LANGUAGE.values() for word in words.split())
