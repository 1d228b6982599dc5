"""Identity resolution for accounts, based on shared contact details and devices."""
