"""Clinical code lists and answer maps used by the drug and smoking flags."""

from __future__ import annotations

# ACE inhibitors, ATC codes (47): C09AA01-C09AA16, C09BA01-C09BA15,
# C09BB02-C09BB12 and C09BX01-C09BX05.
ACE_INHIBITOR_ATC: tuple[str, ...] = (
    "C09AA01", "C09AA02", "C09AA03", "C09AA04", "C09AA05", "C09AA06", "C09AA07", "C09AA08",
    "C09AA09", "C09AA10", "C09AA11", "C09AA12", "C09AA13", "C09AA14", "C09AA15", "C09AA16",
    "C09BA01", "C09BA02", "C09BA03", "C09BA04", "C09BA05", "C09BA06", "C09BA07", "C09BA08",
    "C09BA09", "C09BA10", "C09BA11", "C09BA12", "C09BA13", "C09BA14", "C09BA15",
    "C09BB02", "C09BB03", "C09BB04", "C09BB05", "C09BB06", "C09BB07", "C09BB08", "C09BB09",
    "C09BB10", "C09BB11", "C09BB12",
    "C09BX01", "C09BX02", "C09BX03", "C09BX04", "C09BX05",
)

# Beta blockers, ATC code and drug name (6).
BETA_BLOCKERS: dict[str, str] = {
    "C07AA05": "propranolol",
    "C07AB02": "metoprolol",
    "C07AB03": "atenolol",
    "C07AB07": "bisoprolol",
    "C07AB12": "nebivolol",
    "C07AG02": "carvedilol",
}
BETA_BLOCKER_ATC: tuple[str, ...] = tuple(BETA_BLOCKERS)

# Answers to "current smoker?" and their flag value; a null answer counts as
# "missing".  Any other text is not an answer and is ignored.
SMOKER_ANSWERS: dict[str, int] = {"missing": 0, "Nee": 0, "N.b.": 0, "Ja": 1}

# Text that stands for a missing drug code.
MISSING_TEXT = "missing"
NA_TEXT = "NA"
