"""DataFrame -> DataFrame jobs over a :class:`marquee.sources.TableSet`."""
