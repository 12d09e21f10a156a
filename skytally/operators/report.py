"""Format the five answers as a text report."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skytally.operators import answers
from skytally.sources.tables import literal_table

_HEADING_SCHEMA = "section int, line_no int, text string"
_LAYOUT_SCHEMA = "section int, part int, question string, template string"


class Section(NamedTuple):
    """A report heading with one printf template per question. Templates take name, continent and value."""

    heading: str
    sentences: dict[str, str]


SECTIONS = (
    Section(
        "Airline with the most flights in progress",
        {answers.BUSIEST_AIRLINE: "%1$s leads with %3$.0f flights in progress."},
    ),
    Section(
        "Airline with the most regional flights on each continent",
        {answers.REGIONAL_LEADER: "%2$s: %1$s leads with %3$.0f regional flights."},
    ),
    Section(
        "Flight in progress with the longest trip",
        {answers.LONGEST_FLIGHT: "Flight %1$s has the longest trip: %3$.0f seconds."},
    ),
    Section(
        "Mean flight length per continent",
        {
            answers.MEAN_DISTANCE_ORIGIN: "Flights from %2$s cover %3$.2f km on average.",
            answers.MEAN_DISTANCE_DESTINATION: "Flights to %2$s cover %3$.2f km on average.",
        },
    ),
    Section(
        "Aircraft manufacturer with the most flights",
        {answers.TOP_MANUFACTURER: "%1$s built the aircraft of %3$.0f flights."},
    ),
)


def report_lines(answers_df: DataFrame) -> DataFrame:
    """Return one line of ``text`` per answer, numbered within its section. Line 0 is the section heading."""
    spark = answers_df.sparkSession
    numbered_sections = list(enumerate(SECTIONS, start=1))
    headings = [
        (number, 0, f"{number}) {section.heading}")
        for number, section in numbered_sections
    ]
    layouts = [
        (number, part, question, template)
        for number, section in numbered_sections
        for part, (question, template) in enumerate(section.sentences.items())
    ]
    with_templates_df = answers_df.join(
        literal_table(spark, layouts, _LAYOUT_SCHEMA), "question"
    )
    lines = with_templates_df.selectExpr(
        "section",
        "row_number() over (partition by section order by part, continent nulls last, name nulls last) as line_no",
        "question",
        "continent",
        "name",
        "printf(template, coalesce(name, '(unnamed)'), coalesce(continent, 'an unknown continent'), value) as text",
    )
    return lines.unionByName(
        literal_table(spark, headings, _HEADING_SCHEMA), allowMissingColumns=True
    )
