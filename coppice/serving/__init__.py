"""The endpoints that tasks call: the interface, an HTTPS client and offline stand-ins."""
