"""Default taxonomy and codebook for the public UCI Adult census dataset."""

from throng.datasets.census import HIGH_INCOME, INCOME, LOW_INCOME, Codebook
from throng.taxonomy import Taxonomy

# Standard generalization hierarchies, with leaf labels spelled as in the data. Releases built from them
# depend on these labels and on the order of siblings.
TREES = {
    "education": {
        "Any": ["Without-Post-Secondary", "Post-secondary"],
        "Without-Post-Secondary": ["Preschool", "Elementary", "Secondary"],
        "Elementary": ["1st-4th", "5th-6th", "7th-8th"],
        "Secondary": ["Junior-Secondary", "Senior-Secondary"],
        "Junior-Secondary": ["9th", "10th"],
        "Senior-Secondary": ["11th", "12th", "HS-grad"],
        "Post-secondary": ["Some-college", "Assoc", "University"],
        "Assoc": ["Assoc-acdm", "Assoc-voc"],
        "University": ["Bachelors", "Prof-school", "Post-grad"],
        "Post-grad": ["Masters", "Doctorate"],
    },
    "marital_status": {
        "Any": ["Married", "Never-married"],
        "Married": ["Partner-present", "Partner-absent"],
        "Partner-present": ["Married-civ-spouse", "Married-AF-spouse"],
        "Partner-absent": ["Divorced", "Separated", "Widowed", "Married-spouse-absent"],
    },
    "occupation": {
        "Any": ["White-collar", "Blue-collar", "Other"],
        "White-collar": ["Exec-managerial", "Prof-specialty", "Sales", "Adm-clerical"],
        "Blue-collar": [
            "Tech-support",
            "Craft-repair",
            "Machine-op-inspct",
            "Handlers-cleaners",
            "Transport-moving",
            "Priv-house-serv",
        ],
        "Other": [
            "Protective-serv",
            "Armed-Forces",
            "Farming-fishing",
            "Other-service",
        ],
    },
    "native_country": {
        "Any": ["North-America", "Middle-America", "South-America", "Europe", "Asia"],
        "North-America": ["USA", "Canada"],
        "USA": ["United-States", "Outlying-US(Guam-USVI-etc)"],
        "Middle-America": [
            "Mexico",
            "Honduras",
            "Guatemala",
            "Nicaragua",
            "El-Salvador",
        ],
        "South-America": [
            "Western-South-America",
            "Northern-South-America",
            "Caribbean",
        ],
        "Western-South-America": ["Ecuador", "Peru"],
        "Northern-South-America": ["Columbia"],
        "Caribbean": [
            "Puerto-Rico",
            "Dominican-Republic",
            "Jamaica",
            "Cuba",
            "Haiti",
            "Trinadad&Tobago",
        ],
        "Europe": [
            "Western-Europe",
            "Southern-Europe",
            "Southwestern-Europe",
            "Southeastern-Europe",
            "Central-Europe",
        ],
        "Western-Europe": [
            "France",
            "England",
            "Ireland",
            "Scotland",
            "Holand-Netherlands",
        ],
        "Southern-Europe": ["Italy", "Greece"],
        "Southwestern-Europe": ["Portugal"],
        "Southeastern-Europe": ["Yugoslavia"],
        "Central-Europe": ["Hungary", "Germany", "Poland"],
        "Asia": ["Southeastern-Asia", "Southern-Asia", "Eastern-Asia", "Middle-East"],
        "Southeastern-Asia": ["Philippines", "Thailand", "Cambodia", "Vietnam", "Laos"],
        "Southern-Asia": ["India"],
        "Eastern-Asia": ["Japan", "China", "Hong", "Taiwan", "South"],
        "Middle-East": ["Iran"],
    },
    "workclass": {
        "Any": ["Worked", "Never-worked"],
        "Worked": ["With-Pay", "Without-pay"],
        "With-Pay": ["Private", "Self-emp", "Gov"],
        "Self-emp": ["Self-emp-not-inc", "Self-emp-inc"],
        "Gov": ["Federal-gov", "Local-gov", "State-gov"],
    },
    "relationship": {
        "Any": ["In-family", "Not-in-family", "Other-relative", "Unmarried"],
        "In-family": ["Wife", "Own-child", "Husband"],
    },
    "race": {
        "Any": ["White", "Colored"],
        "Colored": ["Asian-Pac-Islander", "Amer-Indian-Eskimo", "Other", "Black"],
    },
    "sex": {"Any": ["Female", "Male"]},
}

# Education levels ordered by code, from 1 to 16.
EDUCATION_LEVELS = (
    "Preschool",
    "1st-4th",
    "5th-6th",
    "7th-8th",
    "9th",
    "10th",
    "11th",
    "12th",
    "HS-grad",
    "Some-college",
    "Assoc-voc",
    "Assoc-acdm",
    "Bachelors",
    "Masters",
    "Prof-school",
    "Doctorate",
)

# Attributes that allow missing values, and the placeholder that represents them in files.
OPTIONAL_ATTRIBUTES = ("workclass", "native_country")
MISSING_VALUE = "null"


def taxonomy() -> Taxonomy:
    return Taxonomy.from_children(TREES)


def codebook() -> Codebook:
    """Return the categories to sample for synthetic records, mostly taken from the taxonomy leaves."""
    trees = taxonomy()
    categories = {
        attribute: [trees.labels[leaf] for leaf in trees.leaves[root]]
        for attribute, root in zip(trees.attributes, trees.roots)
    }
    categories |= {"education": EDUCATION_LEVELS, INCOME: (LOW_INCOME, HIGH_INCOME)}
    for attribute in OPTIONAL_ATTRIBUTES:
        categories[attribute].append(MISSING_VALUE)
    return {
        attribute: dict(enumerate(labels, start=1))
        for attribute, labels in categories.items()
    }
