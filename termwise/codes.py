"""Student record codes and report labels."""

# Enrollment level, status and category codes, and the partnership of the Pathways program.
UNDERGRADUATE = "UG"
DEGREE_SEEKING = "DS"
NON_DEGREE = "ND"
NEW_STUDENT = "New"
READMITTED = "Readmit"
PATHWAYS = "Pathways"

# Course registration statuses.
REGISTERED = "RE"
DROPPED = ("DD", "WD")
WAITLISTED = "WL"

# Operation codes in the enrollment change log.
INSERT, UPDATE, DELETE = "I", "U", "D"

# Term codes are YYYYTT: season names keyed by TT, and the offset between consecutive years.
SEASONS = {"10": "Winter", "30": "Spring", "60": "Summer", "90": "Fall"}
TERM_CODE_YEAR_OFFSET = 100

# Ordered mapping of Pathways year code to class year.
PATHWAYS_CLASS_YEARS = {
    "Y1": "Freshman",
    "Y2": "Sophomore",
    "Y3": "Junior",
    "Y4": "Senior",
    "Y5": "Continuing Senior",
    "Y6": "Continuing Senior",
    "Y7+": "Continuing Senior",
}
PATHWAYS_YEARS = tuple(PATHWAYS_CLASS_YEARS)
SENIOR_CLASS_YEARS = ("Senior", "Continuing Senior")
MASTERS = "Masters"

# Graduation label suffixes, strongest evidence first, followed by the labels that have no term.
GRADUATE_SUFFIX = " Graduate"
APPLICANT_SUFFIX = " Degree Applicant"
ESTIMATED_SUFFIX = " Estimated"
NOT_PROJECTED = "N/A"
MISSED = "Missed"

# Program milestones.
FIRST_TERM = "First term"
GRADUATING_TERM = "Graduating term"
MID_PROGRAM = "Mid-Program"

# Placeholders for a scalar lookup with multiple matches, and for no matching advisor rule.
AMBIGUOUS = "Ambiguous"
UNASSIGNED = "Unassigned"

YES, NO = "Yes", "No"
