from trailscope.cli import main

main()
