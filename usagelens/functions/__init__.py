"""Column-level building blocks: JSON, dates, IP addresses and segment labels."""
