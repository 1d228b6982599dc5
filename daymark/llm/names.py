"""Personal names by script and gender, for name detection and surrogate generation."""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from random import Random

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"
GIVEN, FAMILY = "given", "family"


@dataclass(frozen=True)
class Script:
    """Common given names, plus syllables and suffixes for synthetic names; all space-separated."""

    given: Mapping[str, str]
    syllables: str
    given_endings: Mapping[str, str]
    family_endings: Mapping[str, str]


# Keyed by the first word of the Unicode character names of each script's letters.
SCRIPTS = {
    "LATIN": Script(
        given={
            FEMALE: "Aisha Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima "
            "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary María Olivia "
            "Patricia Priya Sabine Sarah Sophie Susan",
            MALE: "Ahmed Andreas Antonio Carlos Charles Daniel David François Hans James Javier "
            "John Joseph José Juan Klaus Luis Michael Mohammed Nicolas Paul Peter Pierre Rahul "
            "Rajesh Richard Robert Stefan Thomas William",
        },
        syllables="al an ar bel cor dal el fen gar hal jor kel lin mar nor or per ros sel tor val",
        given_endings={FEMALE: "a ina ella ette ia", MALE: "o us an ert ian"},
        family_endings={UNKNOWN: "son ley ford mann berg ez ier ton wood"},
    ),
    "CYRILLIC": Script(
        given={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        syllables="бел вер гор дан жар зор кор лад мир нов рад свет тих яр",
        given_endings={FEMALE: "а ина ия ослава", MALE: "ий омир ослав ан"},
        family_endings={FEMALE: "ова ева ина ская", MALE: "ов ев ин ский"},
    ),
    "GREEK": Script(
        given={
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
        },
        syllables="αλ βαρ γαλ δαμ θαλ καρ λαμ μαν νικ παν σταμ φωτ",
        given_endings={FEMALE: "ία ίνα ούλα", MALE: "ίας ίνος άρης"},
        family_endings={FEMALE: "οπούλου άκη ίδου", MALE: "όπουλος άκης ίδης"},
    ),
    "DEVANAGARI": Script(
        given={
            FEMALE: "अंजलि अनीता दीपिका नेहा प्रिया सुनीता",
            MALE: "अमित राजेश राहुल रोहित संजय सुरेश",
        },
        syllables="कम गिर चंद जय तर धन नव पर मन रव विन सुर",
        given_endings={FEMALE: "िता िका िनी", MALE: "ेश ेंद्र दीप"},
        family_endings={UNKNOWN: "कर वाल पुरी नाथ"},
    ),
}

# Honorifics, mapped to the gender that each implies.
TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], FEMALE
    ),
    **dict.fromkeys(["госпожа", "κυρία", "श्रीमती"], FEMALE),
    **dict.fromkeys(
        ["Mr", "Herr", "Monsieur", "Señor", "господин", "κύριος", "श्री"], MALE
    ),
    **dict.fromkeys(["Dr", "Prof"], UNKNOWN),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names.split()
}


def name_shape(name: str, role: str, title: str | None = None) -> str:
    """Return a name's role, script and gender, the only attributes its surrogate preserves."""
    script = unicodedata.name(name[0], "").partition(" ")[0]
    script = script if script in SCRIPTS else "LATIN"
    if role == GIVEN:
        return (
            f"{role} {script} {GENDER_BY_NAME.get(name) or TITLES.get(title, UNKNOWN)}"
        )
    endings = SCRIPTS[script].family_endings.items()
    genders = (
        gender for gender, suffixes in endings if name.endswith(tuple(suffixes.split()))
    )
    return f"{role} {script} {next(genders, UNKNOWN)}"


def generate_name(shape: str, attempt: int, rng: Random) -> str:
    """Generate a name matching ``shape``. The pool grows with ``attempt``, so it never runs out."""
    role, script_name, gender = shape.split()
    script = SCRIPTS[script_name]

    def choose_for_gender(by_gender: Mapping[str, str]) -> str:
        return rng.choice(
            (by_gender.get(gender) or " ".join(by_gender.values())).split()
        )

    if role == GIVEN and not attempt:
        return choose_for_gender(script.given)
    stem = "".join(rng.choices(script.syllables.split(), k=2 + attempt // 2))
    endings = script.given_endings if role == GIVEN else script.family_endings
    return stem.capitalize() + choose_for_gender(endings)
