"""Services with published trip records and the range of years to collect for each."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Service:
    """A dataset of monthly files, defined by its link title on the index page and an inclusive year range."""

    title: str
    first_year: int
    last_year: int

    @property
    def name(self) -> str:
        """The first two words of the title, concatenated. Also the service's directory name in the lake."""
        return "".join(self.title.split(" ")[:2])

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)


# Link titles exactly as the publisher writes them, with the first and last year to collect.
HIGH_VOLUME = Service("High Volume For-Hire Vehicle Trip Records", 2019, 2024)
YELLOW = Service("Yellow Taxi Trip Records", 2009, 2024)
GREEN = Service("Green Taxi Trip Records", 2014, 2024)
FOR_HIRE = Service("For-Hire Vehicle Trip Records", 2015, 2024)

SERVICES = (HIGH_VOLUME, YELLOW, GREEN, FOR_HIRE)
SERVICE_NAMES = tuple(service.name for service in SERVICES)
