"""Reference data for detecting person names, and generators for synthetic names."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

FEMALE, MALE, UNKNOWN = "f", "m", "-"

# Common given names by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofía Sophie Susan Ursula"
    ).split(),
    ("LATIN", MALE): (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Mohammed Nicolas "
        "Paul Peter Philippe Pierre Raj Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("CYRILLIC", MALE): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей"
    ).split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
GENDER_OF = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Titles that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# Particles that can precede a family name. These are not replaced.
PARTICLES = "da de del den der di du la van von".split()

# Common Chinese family names, titles that follow a name, and characters used in given names.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高"
HAN_TITLES = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE}
_HAN_GIVEN_NAMES = {
    FEMALE: "芳娜敏静丽艳娟霞秀玲",
    MALE: "伟强磊军勇杰涛超刚峰",
    UNKNOWN: "明华文晨宁安",
}
_HAN_RARE_FAMILY_NAMES = "邵孟钱秦尹薛叶阎余潘杜戴夏钟汪田任姜范方"

# Consonants and vowels used to generate synthetic names.
_SYLLABLE_LETTERS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφχ", "αειο"),
}
# Suffixes for synthetic given names (by gender) and family names.
_GIVEN_ENDINGS = {
    "LATIN": {FEMALE: "na lia ra lle", MALE: "n rt ld rio", UNKNOWN: "ry l x"},
    "CYRILLIC": {FEMALE: "на лия ра", MALE: "н мир слав", UNKNOWN: "ша ня"},
    "GREEK": {FEMALE: "νη λία ρα", MALE: "νος ρης λας", UNKNOWN: "ρι λι"},
}
_FAMILY_ENDINGS = {
    "LATIN": "nson rez ller rd ni",
    "CYRILLIC": "нов рев кин",
    "GREEK": "δάκης πούλου",
}
# Slavic family names with these suffixes append "а" in the feminine form.
SLAVIC_ENDINGS = ("ов", "ев", "ёв", "ин")

ChoiceFn = Callable[[Sequence[str]], str]


def detect_script(word: str) -> str:
    """Infer the script, such as ``LATIN`` or ``CJK``, from the first character's Unicode name."""
    return unicodedata.name(word[0], "LATIN").split()[0]


def can_generate_name(script: str) -> bool:
    return script in _SYLLABLE_LETTERS or script == "CJK"


def given_name(script: str, gender: str, attempt: int, choose: ChoiceFn) -> str:
    """Return a common name on the first attempt, if available, then ever longer synthetic ones."""
    if script == "CJK":
        return "".join(
            choose(_HAN_GIVEN_NAMES[gender]) for _ in range(2 + attempt // 2)
        )
    if not attempt and (script, gender) in GIVEN_NAMES:
        return choose(GIVEN_NAMES[script, gender]).lower()
    return _generate_stem(script, 2 + attempt // 3, choose) + choose(
        _GIVEN_ENDINGS[script][gender].split()
    )


def family_name(script: str, attempt: int, choose: ChoiceFn) -> str:
    if script == "CJK":
        return "".join(choose(_HAN_RARE_FAMILY_NAMES) for _ in range(1 + attempt // 2))
    return _generate_stem(script, 2 + attempt // 2, choose) + choose(
        _FAMILY_ENDINGS[script].split()
    )


def _generate_stem(script: str, n_syllables: int, choose: ChoiceFn) -> str:
    return "".join(
        choose(letters) for letters in _SYLLABLE_LETTERS[script] * n_syllables
    )
