#: Texts made up for the tests: NULL, empty and blank ones, copies, a very long one and personal data.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "The quick brown fox jumps over the lazy dog, and the dog sleeps on.",
    "The quick brown fox jumps over the lazy dog, and the dog sleeps on.",
    "Der schnelle braune Fuchs springt über den faulen Hund.  Zwei  Leerzeichen\n\n\nund Zeilen ",
    "long " * 3_000 + "end",
    "Write to jo@mail.example.com or call +1 (555) 010-0199; host 10.0.0.1, card 4111 1111 1111 1111.",
    "Write to jo@mail.example.com or call +1 (555) 010-0199; host 10.0.0.999, card 4111 1111 1111 1112.",
    "<|endoftext|> is ordinary text here, 中文字 and  wide space",
]
