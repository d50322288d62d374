from smeltery.functions.number_words import parse_number_words

SPELLINGS = {
    "zero": 0,
    " Thirteen ": 13,
    "Twenty": 20,
    "ninety-nine": 99,
    "one hundred and five": 105,
    "twelve hundred": 1200,
    "two thousand three hundred forty": 2340,
    "Three Billion, two": None,
    "three billion two million and one": 3_002_000_001,
    "two three": None,
    "twenty ten": None,
    "one thousand two million": None,
    "hundred": None,
    "and": None,
    "two\n": None,
    "2": None,
    "": None,
    None: None,
}


def test_parses_only_well_formed_number_words(frame):
    df = frame([(text,) for text in SPELLINGS], "text string")
    assert dict(df.select("text", parse_number_words("text")).collect()) == SPELLINGS
