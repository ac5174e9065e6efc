"""Domain constants: permit type codes, county towns, keywords and tokens.

These are the default parameters of the cleaning operators. The code lists are
the city's permit sub-type codes as they appear in its construction reports.
"""

# Residential sub-type codes kept by cleaning: single family, townhouse,
# duplex, 3-4 units, 5+ units, group living, other/mixed use, commercial
# remodel, and the two "unspecified" values (empty text and the text 'None').
RESIDENTIAL_CODES = ["BNMRA", "BNMRB", "BNCON", "BNRDX", "BNSFR", "BNSFT", "BNROS", "BAARC", "", "None"]

# Commercial sub-type codes (BNCON is mixed use and lands here and in residential):
# other new building, office, retail, service station, industrial, hotel, other.
COMMERCIAL_CODES = ["BNCON", "BNCOP", "BNCSC", "BNCSS", "BNCID", "BNRHM", "BO/S/C"]

# Public sub-type codes: church, hospital, parking, public works, education, recreation.
PUBLIC_CODES = ["BNCCR", "BNCHI", "BNCPG", "BNCPW", "BNCSE", "BNCSR"]

CONSTRUCTION_CATEGORIES = {
    "residential": RESIDENTIAL_CODES,
    "commercial": COMMERCIAL_CODES,
    "public": PUBLIC_CODES,
}

# County towns whose permits are kept (compared after lower-casing).
COUNTY_TOWNS = ["missoula", "bonner"]

# County description keywords and the dwelling count each implies; 'multi'
# means an unknown count of three or more. Matching is leftmost, any case, and
# at one position 'sfr' wins over 'sf'.
UNIT_KEYWORDS = {"sfr": 1, "sf": 1, "single": 1, "duplex": 2, "multi": None}
UNIT_KEYWORD_ORDER = ["sfr", "sf", "single", "duplex", "multi"]

# Cell texts that county extracts use for a missing value.
NULL_TOKENS = ["na", "n/a", "NA", "N/A", "nan"]

# City name written on every cleaned city permit.
CITY_NAME = "Missoula"

# Address text marking master-plan lines, matched case-sensitively as a substring.
MASTER_PLAN_PATTERN = "MSTR"

# Locating tier labels, in the order the tiers run.
TIER_PARCEL = "geocode"
TIER_ADDRESS = "fulladdr"
TIER_ADDRESS_PARCEL = "a.parcelid"
TIER_STREET = "TH/C"

# Street-name tier: directions dropped before the street name, words that start
# a unit designator, and street suffixes dropped from the end.
STREET_DIRECTIONS = ["N", "S", "E", "W"]
UNIT_WORDS = ["UNIT", "APT"]
STREET_SUFFIXES = ["ST", "AVE", "DR", "LN", "CT", "WAY", "PL", "LOOP", "RD", "BLVD", "HWY"]

# Square feet per acre; layer coordinates are planar feet.
SQFT_PER_ACRE = 43560.0

# Spreadsheet day serials count days after this date.
SPREADSHEET_EPOCH = "1899-12-30"

# The working coordinate system: NAD83 / Montana state plane, Lambert conformal
# conic with two standard parallels, in international feet.
LCC_PARAMS = {
    "a": 6378137.0,
    "inv_f": 298.257222101,
    "lat1": 49.0,
    "lat2": 45.0,
    "lat0": 44.25,
    "lon0": -109.5,
    "false_easting_ft": 1968503.937,
    "false_northing_ft": 0.0,
    "ft_in_m": 0.3048,
}

# Beginnings of words in descriptions of building work that adds no dwelling.
NO_DWELLING_WORDS = ["barn", "carport", "deck", "fence", "garage", "greenhouse", "pool", "porch", "remodel", "repair",
                     "roof", "shed", "shop", "sign", "solar", "storage"]

# Beginnings of words for a home of its own.
HOME_WORDS = ["cabin", "dwelling", "home", "house", "residence", "townhom", "townhouse"]
