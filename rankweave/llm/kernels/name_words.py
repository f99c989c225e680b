"""Word lists for detecting person names. All entries are lowercase."""

FEMALE, MALE, UNKNOWN = "f", "m", ""

# Common given names in the Latin, Cyrillic, Greek, Arabic and Devanagari scripts, by usual gender.
GIVEN_NAMES = {
    name: gender
    for gender, names in {
        FEMALE: """
            aisha alice amanda amelie ann anna ashley barbara camille carmen catherine charlotte
            claire elena elizabeth emily emma fatima giulia hannah helen isabel jane jennifer
            jessica julia karen laura linda lisa lucia margaret maria marie mary monika nancy
            nathalie olivia patricia priya sabine sarah sofia sophie susan ursula
            анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна
            αικατερίνη βασιλική γεωργία ελένη μαρία σοφία
            خديجة زينب عائشة فاطمة مريم
            अनीता प्रिया सुनीता""",
        MALE: """
            ahmed ali andreas andrew antonio carlos charles christopher daniel david diego edward
            francois george hans henry ibrahim jacques james javier jean john jose joseph juan klaus
            luis marco matthew michael miguel mohamed mohammed muhammad omar paul peter philippe
            pierre rahul richard robert stefan steven thomas william wolfgang
            александр алексей андрей владимир дмитрий иван михаил николай павел сергей
            γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης
            إبراهيم أحمد خالد محمد يوسف
            अमित राजेश राहुल""",
    }.items()
    for name in names.split()
}
# Honorifics that precede a name, mapped to the gender they imply.
TITLES = {
    title: gender
    for gender, titles in {
        FEMALE: "frau madame miss mme mrs ms señora sra госпожа κυρία السيدة גברת श्रीमती",
        MALE: "herr monsieur mr señor sr господин κύριος السيد מר श्री",
        UNKNOWN: "dr mx prof الدكتور डॉ",
    }.items()
    for title in titles.split()
}
# Honorifics that follow a name, and the most common Chinese family names.
CHINESE_TITLES = "先生 女士 小姐".split()
JAPANESE_TITLES = "さん 様 氏".split()
KOREAN_TITLES = "씨 님".split()
CHINESE_FAMILY_NAMES = "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林高罗羅"

# Context cues: greetings that often precede a name, and speech verbs that often follow one.
GREETINGS = set(
    "bonjour cher chère dear hallo hello hi hola liebe lieber querida querido".split()
)
SPEECH_VERBS = set("asked dijo dit replied said sagte says told wrote".split())
# Particles that appear within family names.
PARTICLES = set(
    "bin da das de del della den der di dos du ibn la las le los ten ter van von".split()
)
# Names that are also common words.
AMBIGUOUS_NAMES = set(
    """baker bell black brown bush cook fox grace gray green hall hill hope king long mark may price
    rose stone west white will wood young""".split()
)

# A preceding article indicates a non-person entity.
ARTICLES = set("das der die ein eine el la las le les los the un una une".split())
# Stop words that are capitalized only at the start of a sentence or in a heading.
FUNCTION_WORDS = ARTICLES | set(
    """a about after also an and as ask at before but by call contact for from he her here his how
    however if in is it later meet my no not now of on or our please see she so thanks that their
    then there these they this to today was we what when where while who why with yesterday you your
    aber als auch dann er es für ich im mit nach sie und wir
    alors avec dans elle et il mais nous pour puis sur
    con cuando en entonces ella para pero por y""".split()
)
# Words that mark a capitalized span as the name of a location, organization or work.
NON_PERSON_WORDS = set(
    """act airport association avenue bank city college commons company corp corporation county
    department foundation gmbh group hospital hotel inc institute island lake license ltd mount
    museum new north river road saint san school society south states street united
    university""".split()
)
