"""Ad performance analytics: audience reach, click trends and conversion attribution."""
