"""Audience analytics by device platform, based on joining accounts to sign-ins."""
