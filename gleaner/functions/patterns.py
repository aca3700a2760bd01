"""Regular expressions that define what the jobs extract.

The three address patterns are kept exactly as the boards' jobs use them:
the two narrow ones are the historical patterns of the contact jobs (they cut
dotted or hyphenated names and subdomains short on purpose, so results stay
comparable with existing ledgers); the full one is used by the page-wide
reports. All are Java regular expressions evaluated inside the JVM, where
``\\w`` is ASCII-only, matching is case-sensitive, leftmost and non-overlapping.
"""

# Address patterns: narrow (letters and _ in the domain), narrow with digits
# in the domain, and the full address pattern of the page-wide reports.
EMAIL_NARROW = r"(\w+@[a-zA-Z_]+?\.[a-zA-Z]{2,6})"
EMAIL_DIGITS = r"(\w+@[a-zA-Z0-9_]+?\.[a-zA-Z]{2,6})"
EMAIL_FULL = r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"



def linear(address: str) -> str:
    """An address pattern with the same matches that reads a page in one pass.

    A name is tried only from the start of a run of its characters, or from
    where the last match ended, and never shortened. So a page with a very long
    unbroken run costs no more than others.
    """
    name, rest = address[1:].split("+@", 1)
    return rf"(?:(?<!{name})|\G)({name}++@{rest}"


# Date patterns: the token after a "Label: " prefix, a slash date
# (month/day/year, padding optional) and an ISO date.
DATE_LABELLED = r"\w+:\D([A-Za-z0-9-]+)"
DATE_SLASH = r"(\d{1,2}\/\d{1,2}\/\d{4})"
DATE_ISO = r"(\d{4}\-\d{1,2}\-\d{1,2})"
