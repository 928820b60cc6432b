"""Fallback country codes, used when the data directory has no ``builtin_countries`` table."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.frames import literal_frame

# ISO 3166-1 alpha-3 and numeric codes of reporting countries, except that trade statistics use 842 for the
# United States. The list is partial: SRB, MDA, COD and CIV, among others, must come from the country mapping sheet.
STANDARD_CODES = {
    "AFG": "004",
    "AGO": "024",
    "ALB": "008",
    "AND": "020",
    "ARE": "784",
    "ARG": "032",
    "ARM": "051",
    "ASM": "016",
    "ATG": "028",
    "AUS": "036",
    "AUT": "040",
    "AZE": "031",
    "BDI": "108",
    "BEL": "056",
    "BEN": "204",
    "BGD": "050",
    "BGR": "100",
    "BHR": "048",
    "BHS": "044",
    "BIH": "070",
    "BLR": "112",
    "BLZ": "084",
    "BMU": "060",
    "BOL": "068",
    "BRA": "076",
    "BRB": "052",
    "BRN": "096",
    "BTN": "064",
    "BWA": "072",
    "CAF": "140",
    "CAN": "124",
    "CHE": "756",
    "CHL": "152",
    "CHN": "156",
    "CMR": "120",
    "COG": "178",
    "COL": "170",
    "COM": "174",
    "CPV": "132",
    "CRI": "188",
    "CUB": "192",
    "CYP": "196",
    "CZE": "203",
    "DEU": "276",
    "DNK": "208",
    "DOM": "214",
    "DZA": "012",
    "ECU": "218",
    "EGY": "818",
    "ERI": "232",
    "ESH": "732",
    "ESP": "724",
    "EST": "233",
    "ETH": "231",
    "FIN": "246",
    "FRA": "250",
    "FRO": "234",
    "GAB": "266",
    "GBR": "826",
    "GEO": "268",
    "GHA": "288",
    "GIN": "324",
    "GMB": "270",
    "GNQ": "226",
    "GRC": "300",
    "GRD": "308",
    "GRL": "304",
    "GTM": "320",
    "GUY": "328",
    "HKG": "344",
    "HND": "340",
    "HRV": "191",
    "HTI": "332",
    "HUN": "348",
    "IDN": "360",
    "IND": "356",
    "IRL": "372",
    "IRN": "364",
    "IRQ": "368",
    "ISL": "352",
    "ISR": "376",
    "ITA": "380",
    "JAM": "388",
    "JOR": "400",
    "JPN": "392",
    "KAZ": "398",
    "KEN": "404",
    "KGZ": "417",
    "KHM": "116",
    "KOR": "410",
    "KWT": "414",
    "LAO": "418",
    "LBN": "422",
    "LBR": "430",
    "LBY": "434",
    "LKA": "144",
    "LSO": "426",
    "LTU": "440",
    "LUX": "442",
    "LVA": "428",
    "MAC": "446",
    "MAR": "504",
    "MDG": "450",
    "MDV": "462",
    "MEX": "484",
    "MLI": "466",
    "MLT": "470",
    "MMR": "104",
    "MNG": "496",
    "MOZ": "508",
    "MRT": "478",
    "MUS": "480",
    "MWI": "454",
    "MYS": "458",
    "NAM": "516",
    "NER": "562",
    "NGA": "566",
    "NIC": "558",
    "NLD": "528",
    "NOR": "578",
    "NPL": "524",
    "NZL": "554",
    "OMN": "512",
    "PAK": "586",
    "PAN": "591",
    "PER": "604",
    "PHL": "608",
    "PNG": "598",
    "POL": "616",
    "PRK": "408",
    "PRT": "620",
    "PRY": "600",
    "QAT": "634",
    "ROU": "642",
    "RUS": "643",
    "RWA": "646",
    "SAU": "682",
    "SDN": "729",
    "SEN": "686",
    "SGP": "702",
    "SLB": "090",
    "SLE": "694",
    "SLV": "222",
    "SMR": "674",
    "SOM": "706",
    "SUR": "740",
    "SVK": "703",
    "SVN": "705",
    "SWE": "752",
    "SYC": "690",
    "SYR": "760",
    "TCD": "148",
    "TGO": "768",
    "THA": "764",
    "TJK": "762",
    "TKM": "795",
    "TTO": "780",
    "TUN": "788",
    "TUR": "792",
    "TWN": "158",
    "TZA": "834",
    "UGA": "800",
    "UKR": "804",
    "URY": "858",
    "USA": "842",
    "UZB": "860",
    "VEN": "862",
    "VNM": "704",
    "WSM": "882",
    "YEM": "887",
    "ZAF": "710",
    "ZMB": "894",
    "ZWE": "716",
}


def build_standard_codes_table(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_CODES`` as a DataFrame with ``iso3`` and ``country_code`` columns."""
    return literal_frame(
        spark, STANDARD_CODES.items(), "iso3 string, country_code string"
    )
