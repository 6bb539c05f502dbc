"""The Data Vault: hashed staging, hubs, links and satellites."""
