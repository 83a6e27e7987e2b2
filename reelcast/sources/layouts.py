"""Names and layouts of the dataset files. All are ISO-8859-1 encoded, with no header, quoting or padding."""

from dataclasses import dataclass

from reelcast.functions.movies import GENRE_COLUMNS

INTEGER = "bigint"
TEXT = "string"


@dataclass(frozen=True)
class Layout:
    """A delimited file format. ``delimiter`` is a regex for one character; ``fields`` maps names to types, in order."""

    delimiter: str
    fields: dict[str, str]


RATING_LAYOUT = Layout(
    "\t",
    {"user_id": INTEGER, "movie_id": INTEGER, "rating": INTEGER, "rated_at": INTEGER},
)
MOVIE_LAYOUT = Layout(
    r"\|",
    {
        "movie_id": INTEGER,
        "title": TEXT,
        "release_date": TEXT,
        "video_release_date": TEXT,
        "info_url": TEXT,
        **dict.fromkeys(GENRE_COLUMNS.values(), INTEGER),
    },
)
USER_LAYOUT = Layout(
    r"\|",
    {
        "user_id": INTEGER,
        "age": INTEGER,
        "gender": TEXT,
        "occupation": TEXT,
        "zip_code": TEXT,
    },
)
TOTALS_LAYOUT = Layout(" ", {"declared": INTEGER, "noun": TEXT})
GENRE_LAYOUT = Layout(r"\|", {"listed_name": TEXT, "flag_no": INTEGER})
OCCUPATION_LAYOUT = Layout("\n", {"occupation": TEXT})

# The standard file names.
RATING_FILE = "u.data"
MOVIE_FILE = "u.item"
USER_FILE = "u.user"
TOTALS_FILE = "u.info"
GENRE_FILE = "u.genre"
OCCUPATION_FILE = "u.occupation"
STANDARD_FILES = (
    RATING_FILE,
    MOVIE_FILE,
    USER_FILE,
    TOTALS_FILE,
    GENRE_FILE,
    OCCUPATION_FILE,
)

# The three files required for training, keyed by table name.
TABLE_FILES = {"ratings": RATING_FILE, "movies": MOVIE_FILE, "users": USER_FILE}

# The standard splits: five folds by row position, and two test sets of ten ratings per user.
FOLD_SPLITS = ("u1", "u2", "u3", "u4", "u5")
USER_SPLITS = ("ua", "ub")
SPLITS = FOLD_SPLITS + USER_SPLITS
TEST_FILES = {split: f"{split}.test" for split in SPLITS}

# Folders to search for a delivery's files, in priority order. Archives often nest their top-level folder.
DATA_FOLDERS = ("dataset", "dataset/dataset")

LAYOUTS = {
    RATING_FILE: RATING_LAYOUT,
    MOVIE_FILE: MOVIE_LAYOUT,
    USER_FILE: USER_LAYOUT,
    TOTALS_FILE: TOTALS_LAYOUT,
    GENRE_FILE: GENRE_LAYOUT,
    OCCUPATION_FILE: OCCUPATION_LAYOUT,
    **dict.fromkeys(TEST_FILES.values(), RATING_LAYOUT),
}
