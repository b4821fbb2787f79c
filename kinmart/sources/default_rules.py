"""Default cleansing rules, used when a source does not provide its own rule tables."""

from pyspark.sql import DataFrame, SparkSession

from kinmart.operators.rows import literal_table
from kinmart.sources.schemas import EMAIL_RULES, FIRST_NAMES, NUMBERING_PLAN, SCHEMAS

# Common email domain misspellings and their corrections, in the order they are applied.
HOST_REPAIRS = (
    ("@gmai.com", "@gmail.com"),
    ("@gamil.com", "@gmail.com"),
    ("@gmal.com", "@gmail.com"),
    ("@gmil.com", "@gmail.com"),
    ("@gsmsil.com", "@gmail.com"),
    ("@gmail.coml", "@gmail.com"),
    ("@gmail.vom", "@gmail.com"),
    ("@gmqil.com", "@gmail.com"),
    ("@gemail.com", "@gmail.com"),
    ("@gmail.coma", "@gmail.com"),
    ("@hormail.com", "@hotmail.com"),
    ("@homail.com", "@hotmail.com"),
    ("@hotmail.con", "@hotmail.com"),
    ("@hotmai.com", "@hotmail.com"),
    ("@hotnail.com", "@hotmail.com"),
    ("@hotmial.com", "@hotmail.com"),
    ("@hotmil.com", "@hotmail.com"),
    ("@hotamil.com", "@hotmail.com"),
    ("@htmail.com", "@hotmail.com"),
    ("@jotmail.com", "@hotmail.com"),
    ("@hotmail.vom", "@hotmail.com"),
    ("@yahool.com", "@yahoo.com"),
    ("@yahoo.com.be", "@yahoo.com"),
    ("@yhaoo.com.br", "@yahoo.com"),
    ("@yahoo.com.bar", "@yahoo.com"),
)

# Brazilian given names that determine the gender at any position in a full name, overriding any stored value.
GENDER_OVERRIDE_NAMES = {
    "MASCULINO": """Luiz Thiago Davi Robson Wellington Willian Fábio Vinícius Everton Jeferson Junior Antônio
        Murilo Breno Ryan Kaique Kauan Jhonatan Adilson Kaio Gilson Caique Kauã Alexsandro Jonatas Washington
        Higor Maicon Sidney Eder Fabrício Weslley Yago Maycon Sidnei Edilson Ailton Cauã Valdir Wanderson""",
    "FEMININO": """Thais Andressa Kelly Gisele Daiane Talita Vitoria Janaina Giovana Tamires Elisangela Dayane
        Thaís Nayara Lais Sueli Regiane Andreza Carol Gabrielly Yasmim Isadora Roseli Thamires Suelen Geovana
        Aparecida Luciene Rayssa Thayna Rayane Tais Geovanna Lidiane Laís Heloisa Isabelly Deise Mônica Maiara
        Rafaela Glaucia Stefany Keila Cleide Franciele Nathália Tainá Iara Nicolly Cibele Laryssa Janaína
        Thays Rosemeire Andréia Nicoly""",
}

# Very common Brazilian first names, used to infer a missing gender.
COMMON_NAMES = {
    "male": """Alexandre Anderson André Antonio Bruno Carlos Daniel Diego Edson Eduardo Felipe Fernando Francisco
        Gabriel Guilherme Gustavo João Jorge José Leandro Leonardo Lucas Manoel Marcelo Márcio Marcos Mateus
        Matheus Miguel Paulo Pedro Rafael Raimundo Ricardo Roberto Rodrigo Sebastião Sérgio Tiago Vitor""",
    "female": """Adriana Aline Amanda Ana Antônia Beatriz Bruna Camila Carla Cláudia Cristiane Daniela Débora
        Eliane Fernanda Francisca Gabriela Helena Jéssica Júlia Juliana Larissa Laura Letícia Luana Luciana
        Márcia Maria Mariana Natália Patrícia Paula Priscila Raquel Renata Rita Sandra Simone Sônia Vanessa""",
}

# Brazil's telephone area codes.
AREA_CODES = """11 12 13 14 15 16 17 18 19 21 22 24 27 28 31 32 33 34 35 37 38 41 42 43 44 45 46 47 48 49
    51 53 54 55 61 62 63 64 65 66 67 68 69 71 73 74 75 77 79 81 82 83 84 85 86 87 88 89
    91 92 93 94 95 96 97 98 99"""
# Length of a Brazilian national number, keyed by the digit after the area code: 2 to 5 landline, 9 mobile.
NATIONAL_NUMBER_LENGTHS = {"2": 10, "3": 10, "4": 10, "5": 10, "9": 11}


def email_rules(spark: SparkSession) -> DataFrame:
    """Return the 25 correction rules for common email domains."""
    rows = [(rule_no, *repair) for rule_no, repair in enumerate(HOST_REPAIRS, start=1)]
    return literal_table(spark, SCHEMAS[EMAIL_RULES], rows)


def first_names(spark: SparkSession) -> DataFrame:
    """Return the first names that override gender and the common names used to infer it."""
    override_rows = [
        (name, None, gender)
        for gender, names in GENDER_OVERRIDE_NAMES.items()
        for name in names.split()
    ]
    common_rows = [
        (name, label, None)
        for label, names in COMMON_NAMES.items()
        for name in names.split()
    ]
    return literal_table(spark, SCHEMAS[FIRST_NAMES], override_rows + common_rows)


def numbering_plan(spark: SparkSession) -> DataFrame:
    """Return Brazil's landline and mobile number ranges."""
    rows = [
        ("55", area + digit, length)
        for area in AREA_CODES.split()
        for digit, length in NATIONAL_NUMBER_LENGTHS.items()
    ]
    return literal_table(spark, SCHEMAS[NUMBERING_PLAN], rows)
