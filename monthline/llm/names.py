"""Common personal names and components for generating synthetic ones, by writing script."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name data for one writing script. Word lists are lowercase and space-separated.

    A surname consists of one or more stems and an ending. In scripts with gendered surnames, those
    matching the ``feminine`` regex get one of the ``feminine_endings``.
    """

    name: str
    vowels: str
    consonants: str
    titles: str
    female: str
    male: str
    stems: str
    endings: str
    feminine: str = "(?!)"
    feminine_endings: str = ""


LATIN = Script(
    name="Latin",
    vowels="aeiou",
    consonants="bcdfghjklmnprstvwz",
    titles="dr frau herr miss mlle mme mr mrs ms prof sr sra srta",
    female="alice anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma "
    "hannah helga ingrid isabel jane jennifer jessica julia karen laura linda lisa lucía margaret "
    "maria maría marie mary monika nancy olivia patricia petra sabine sarah sofia sophie susan",
    male="andrew antonio carlos charles christopher daniel david diego edward françois george hans "
    "jacques james javier john josé joseph juan jürgen klaus luis manuel matthew michael michel "
    "miguel pablo paul pedro peter philippe pierre richard robert stefan steven thomas william "
    "wolfgang",
    stems="ash bar black brad brook cald carl clay cran dal dun east fair gar green hal hart holl "
    "kings lang lind mar mel mont new nor oak pem rad red ros sand stan thorn wake wal west whit",
    endings="berg by dale field ford ham ley man more son ton well wick wood worth",
)

CYRILLIC = Script(
    name="Cyrillic",
    vowels="аеиоуя",
    consonants="бвгдзклмнпрстфх",
    titles="г-жа г-н господин госпожа",
    female="анастасия анна валентина галина дарья екатерина елена ирина ксения людмила марина "
    "мария наталья ольга светлана татьяна юлия",
    male="александр алексей андрей борис виктор владимир дмитрий евгений иван игорь максим михаил "
    "николай олег павел сергей юрий",
    stems="бел берез волк ворон гром дуб жук зим карп клен крыл лес мороз орл сокол тих черн",
    endings="ин ов овский",
    feminine="[ая]$",
    feminine_endings="ина ова овская",
)

GREEK = Script(
    name="Greek",
    vowels="αεηιουω",
    consonants="βγδζθκλμνπρστφχ",
    titles="κα κος κυρία κύριος",
    female="αγγελική αθηνά αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη ιωάννα μαρία σοφία",
    male="αθανάσιος αλέξανδρος ανδρέας γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
    stems="αλεξ αντων βασιλ γεωργ δημητρ θεοδωρ λαμπρ μιχαλ νικολ παυλ πετρ σταυρ στεφαν",
    endings="άκης ίδης όπουλος",
    feminine="[^ς]$",
    feminine_endings="άκη ίδου οπούλου",
)

SCRIPTS = (LATIN, CYRILLIC, GREEK)
